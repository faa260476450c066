"""One entry point per query: ``job(spark, source_dir, ...) -> DataFrame``.

``source_dir`` is the folder holding the raw sources as Parquet
(``offer_feed_flat``, ``offer_feed_pages``, ``event_exports``,
``station_traffic``, ``offer_changes``).  Jobs that publish tables write them
under a fresh run folder on shared storage (see
:mod:`jobmediator.sources.store`) unless ``out_dir`` is given, and return the
tables read back from storage.  Parameters that default to "now" (``as_of``)
can be pinned for reproducible runs.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.operators import quality
from jobmediator.plans import analytics, approx, catalog, changes, companies, ingest, monthly, recommend, repeats, sector_model, terms, upkeep, views
from jobmediator.sources import TEXT_CODEC, materialize, new_run_dir, read_source, write_table
from jobmediator.sources.fs import committed

# ---------------------------------------------------------------- helpers


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _integrated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrated offers, for jobs that read them in one place of their plan."""
    return ingest.integrate_offers(
        _src(spark, source_dir, "offer_feed_flat"), _src(spark, source_dir, "offer_feed_pages")
    )[0]


def _stored(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Integrated offers with the given columns (default: all), stored once for
    jobs that read them in several places."""
    offers = _integrated(spark, source_dir)
    return materialize(spark, offers.select(*columns or offers.columns), new_run_dir(spark, "stored_offers"), TEXT_CODEC)


def _networking(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.integrate_events(_src(spark, source_dir, "event_exports"))[0]


def _transports(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.integrate_stations(_src(spark, source_dir, "station_traffic"))[0]


def integrated_tables(spark: SparkSession, source_dir: str) -> dict:
    """The four integrated tables plus the wrapped offers with URL.

    The offers are stored once; the tables are lazy DataFrames over that store
    and the raw event and station sources.
    """
    integrated = _stored(spark, source_dir)
    return {
        "integrated": integrated,
        "offres": ingest.offres_table(integrated),
        "entreprise": companies.company_dimension(integrated),
        "networking": _networking(spark, source_dir),
        "transports": _transports(spark, source_dir),
    }


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir, "offer_changes")


# ---------------------------------------------------------------- ingestion


def ingest_offer_feeds(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read both offer feeds, wrap them, quarantine conflicting ids and
    publish ``offres``.  Returns the integrated offers with ``company_url``."""
    run = out_dir or new_run_dir(spark, "ingest_offer_feeds")
    integrated, quarantined = ingest.integrate_offers(
        _src(spark, source_dir, "offer_feed_flat"), _src(spark, source_dir, "offer_feed_pages")
    )
    write_table(quarantined, os.path.join(run, "offres_quarantine"))
    staged = materialize(spark, integrated, os.path.join(run, "offres_wrapped"))
    write_table(ingest.offres_table(staged), os.path.join(run, "offres"))
    return staged


def ingest_event_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the events export, quarantine banners and conflicting ids and
    publish ``networking``."""
    run = out_dir or new_run_dir(spark, "ingest_event_export")
    raw = _src(spark, source_dir, "event_exports")
    networking, quarantined = ingest.integrate_events(raw)
    write_table(ingest.event_banners(raw), os.path.join(run, "networking_banners"))
    write_table(quarantined, os.path.join(run, "networking_quarantine"))
    return materialize(spark, networking, os.path.join(run, "networking"))


def ingest_station_traffic(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the station-traffic file, type the traffic, quarantine repeated
    station names and publish ``transports``."""
    run = out_dir or new_run_dir(spark, "ingest_station_traffic")
    transports, quarantined = ingest.integrate_stations(_src(spark, source_dir, "station_traffic"))
    write_table(quarantined, os.path.join(run, "transports_quarantine"))
    return materialize(spark, transports, os.path.join(run, "transports"))


def unnest_offer_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.unnest_offer_pages(_src(spark, source_dir, "offer_feed_pages"))


def offer_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.offer_key_violations(
        _src(spark, source_dir, "offer_feed_flat"), _src(spark, source_dir, "offer_feed_pages")
    )


def offer_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.offer_id_conflicts(
        _src(spark, source_dir, "offer_feed_flat"), _src(spark, source_dir, "offer_feed_pages")
    )


def event_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.event_key_violations(_src(spark, source_dir, "event_exports"))


def event_record_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.event_record_issues(_src(spark, source_dir, "event_exports"))


def station_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.station_key_violations(_src(spark, source_dir, "station_traffic"))


def invalid_station_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.invalid_station_traffic(_src(spark, source_dir, "station_traffic"))


# ---------------------------------------------------------------- companies


def company_dimension(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the company table ``entreprise``."""
    run = out_dir or new_run_dir(spark, "company_dimension")
    return materialize(
        spark, companies.company_dimension(_integrated(spark, source_dir)), os.path.join(run, "entreprise")
    )


def company_rows_as_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    return companies.company_rows_as_loaded(_integrated(spark, source_dir))


def distinct_company_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return companies.distinct_company_pairs(_integrated(spark, source_dir))


def company_url_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return companies.company_url_conflicts(_integrated(spark, source_dir))


# ---------------------------------------------------------------- views


def offres_view(spark: SparkSession, source_dir: str) -> DataFrame:
    t = integrated_tables(spark, source_dir)
    return views.offres_view(t["offres"], t["entreprise"])


def offres_view_as_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    integrated = _stored(spark, source_dir)
    return views.offres_view(ingest.offres_table(integrated), companies.company_rows_as_loaded(integrated))


def offres_networking_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.offres_networking_view(
        _stored(spark, source_dir, "id", "intitule", "secteur"), _networking(spark, source_dir)
    )


def offres_transport_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.offres_transport_view(
        _stored(spark, source_dir, "id", "intitule", "lieu_travail_libelle"), _transports(spark, source_dir)
    )


def offres_transport_view_ascii_fold(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.offres_transport_view(
        _stored(spark, source_dir, "id", "intitule", "lieu_travail_libelle"), _transports(spark, source_dir), mode="ascii"
    )


def recrutement_networking_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.recrutement_networking_view(
        _stored(spark, source_dir, "id", "entreprise_nom"), _networking(spark, source_dir)
    )


def recrutement_networking_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.recrutement_networking_view(
        _stored(spark, source_dir, "id", "entreprise_nom"), _networking(spark, source_dir), literal=True
    )


def company_event_match_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.company_event_match_total(
        _stored(spark, source_dir, "id", "entreprise_nom"), _networking(spark, source_dir)
    )


def sector_networking_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.sector_networking_view(
        ingest.offres_table(_integrated(spark, source_dir)), _networking(spark, source_dir)
    )


def recent_networking_offres_view(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return views.recent_networking_offres_view(
        _stored(spark, source_dir, "id", "intitule", "secteur"), _networking(spark, source_dir), as_of
    )


def company_sector_city_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.company_sector_city_view(ingest.offres_table(_integrated(spark, source_dir)))


def formation_events_view(spark: SparkSession, source_dir: str, keyword: str = "formation") -> DataFrame:
    return views.formation_events_view(
        _stored(spark, source_dir, "id", "intitule", "entreprise_nom"), _networking(spark, source_dir), keyword
    )


def preview_recent_matches(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return views.preview_recent_matches(
        ingest.offres_table(_integrated(spark, source_dir)), _networking(spark, source_dir), as_of
    )


# ---------------------------------------------------------------- changes


def apply_offer_changes(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into ``offres``; publish the new ``offres``, the
    company table, the change log and the set-aside invalid changes."""
    run = out_dir or new_run_dir(spark, "apply_offer_changes")
    integrated = _stored(spark, source_dir)
    offres = ingest.offres_table(integrated)
    entreprise = companies.company_dimension(integrated)
    chg = _changes(spark, source_dir)
    write_table(changes.invalid_changes(chg), os.path.join(run, "changes_quarantine"))
    new_offres = materialize(spark, changes.apply_changes(offres, chg), os.path.join(run, "offres"))
    write_table(
        changes.company_table_after_changes(offres, entreprise, chg, final=new_offres), os.path.join(run, "entreprise")
    )
    _append_log(spark, changes.change_log(chg), os.path.join(run, "trigger_log"))
    return new_offres


def maintain_offers(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """One run of the lasting tables under ``root``: starts them from the feeds
    if there are none, merges the change feed, and reports what it did.  Changes
    that an earlier run received count once."""
    kept = upkeep.OfferUpkeep(spark, root)
    if not kept.run:
        integrated = _stored(spark, source_dir)
        kept.start(ingest.offres_table(integrated), companies.company_dimension(integrated))
    return kept.sizes_after(kept.apply(_changes(spark, source_dir)))


def company_table_after_changes(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "company_table_after_changes")
    integrated = _stored(spark, source_dir)
    result = changes.company_table_after_changes(
        ingest.offres_table(integrated), companies.company_dimension(integrated), _changes(spark, source_dir)
    )
    return materialize(spark, result, os.path.join(run, "entreprise"))


def _append_log(spark: SparkSession, entries: DataFrame, path: str) -> None:
    """Append the entries whose ``id`` the log lacks, so that a repeated run adds nothing."""
    if committed(spark, path):
        entries = entries.join(spark.read.parquet(path).select("id"), "id", "left_anti").select(*entries.columns)
    write_table(entries, path, mode="append")


def offer_change_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append one ``trigger_log`` entry per valid change not yet logged."""
    run = out_dir or new_run_dir(spark, "offer_change_log")
    path = os.path.join(run, "trigger_log")
    _append_log(spark, changes.change_log(_changes(spark, source_dir)), path)
    return spark.read.parquet(path)


def register_new_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return companies.register_companies(
        companies.company_dimension(_integrated(spark, source_dir)),
        changes.inserted_names(_changes(spark, source_dir)),
    )


def _remaining_offers(spark: SparkSession, source_dir: str):
    integrated = _stored(spark, source_dir, "id", "entreprise_nom", "company_url")
    remaining = integrated.join(changes.deleted_ids(_changes(spark, source_dir)), "id", "left_anti")
    return companies.company_dimension(integrated), remaining


def prune_orphan_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    entreprise, remaining = _remaining_offers(spark, source_dir)
    return companies.prune_companies(entreprise, remaining, nulls="ignore")


def prune_orphan_companies_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    entreprise, remaining = _remaining_offers(spark, source_dir)
    return companies.prune_companies(entreprise, remaining, nulls="sql")


def propagate_company_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    integrated = _stored(spark, source_dir, "id", "entreprise_nom", "company_url")
    return changes.propagate_renames(
        integrated, companies.company_dimension(integrated), _changes(spark, source_dir)
    )


def offers_as_of_time(spark: SparkSession, source_dir: str, at=None) -> DataFrame:
    """``offres`` at instant ``at`` (default: now)."""
    at = at if at is not None else dt.datetime.now(dt.timezone.utc)
    return changes.offers_as_of(ingest.offres_table(_stored(spark, source_dir)), _changes(spark, source_dir), at)


def change_volume_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.change_volume_daily(_changes(spark, source_dir))


def late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.late_changes(_changes(spark, source_dir))


def duplicate_change_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.duplicate_deliveries(_changes(spark, source_dir))


def invalid_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.invalid_changes(_changes(spark, source_dir))


def monthly_offers_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open offers per sector at the end of every month of the change feed."""
    return monthly.monthly_offers_by_sector(_stored(spark, source_dir, "id", "secteur"), _changes(spark, source_dir))


def offer_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.offer_lifetimes(_changes(spark, source_dir))


def company_rename_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.rename_groups(_stored(spark, source_dir, "id", "entreprise_nom"), _changes(spark, source_dir))


# ---------------------------------------------------------------- catalog


def publish_mediated_views(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Store the four tables, register them and the eight views by name."""
    run = out_dir or new_run_dir(spark, "publish_mediated_views")
    t = integrated_tables(spark, source_dir)
    stored = {name: materialize(spark, t[name], os.path.join(run, name)) for name in catalog.TABLE_NAMES}
    return catalog.publish(spark, stored, as_of)


def full_reload(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the four tables from the raw sources as a new published version."""
    root = root or new_run_dir(spark, "full_reload")
    return catalog.full_reload(spark, integrated_tables(spark, source_dir), root)


def load_source_files(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the sources, from their original files where there are no Parquet
    tables, into a new published version of the four tables, and profile every
    column of it."""
    root = root or new_run_dir(spark, "load_source_files")
    catalog.full_reload(spark, integrated_tables(spark, source_dir), root)
    loaded = catalog.load_tables(spark, root)
    profiles = [quality.column_profile(loaded[n]).select(F.lit(n).alias("table_name"), "*") for n in catalog.TABLE_NAMES]
    return reduce(DataFrame.unionByName, profiles)


def refresh_views_on_change(
    spark: SparkSession, source_dir: str, acknowledged_seq=None, out_dir: str | None = None, as_of=None
) -> DataFrame:
    """Republish the views over the changed tables if ``offres`` has pending
    log entries, and purge them from the log."""
    run = out_dir or new_run_dir(spark, "refresh_views_on_change")
    chg = _changes(spark, source_dir)
    log = materialize(spark, changes.change_log(chg), os.path.join(run, "trigger_log"))

    def tables() -> dict:
        integrated = _stored(spark, source_dir)
        offres = ingest.offres_table(integrated)
        return {
            "offres": changes.apply_changes(offres, chg),
            "entreprise": changes.company_table_after_changes(offres, companies.company_dimension(integrated), chg),
            "networking": _networking(spark, source_dir),
            "transports": _transports(spark, source_dir),
        }

    status, _ = catalog.refresh_if_changed(
        spark, tables, log, acknowledged_seq, os.path.join(run, "trigger_log_after_purge"), as_of
    )
    return status


# ---------------------------------------------------------------- analytics


def _o(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.offres_table(_integrated(spark, source_dir))


def top_stations_per_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    offres = _stored(spark, source_dir, "id", "lieu_travail_libelle")
    return analytics.top_stations_per_offer(offres, _transports(spark, source_dir))


def offers_per_station(spark: SparkSession, source_dir: str) -> DataFrame:
    offres = _stored(spark, source_dir, "id", "lieu_travail_libelle")
    return analytics.offers_per_station(offres, _transports(spark, source_dir))


def city_transport_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.city_transport_summary(_transports(spark, source_dir))


def offers_without_station(spark: SparkSession, source_dir: str) -> DataFrame:
    offres = _stored(spark, source_dir, "id", "lieu_travail_libelle")
    return analytics.offers_without_station(offres, _transports(spark, source_dir))


def offer_context_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    offres = _stored(spark, source_dir, "id", "lieu_travail_libelle", "secteur")
    return analytics.offer_context_summary(
        offres, _networking(spark, source_dir), _transports(spark, source_dir), as_of
    )


def offers_near_station_lines(spark: SparkSession, source_dir: str, line: str | None = None) -> DataFrame:
    offres = _stored(spark, source_dir, "id", "intitule", "lieu_travail_libelle")
    return analytics.offers_near_station_lines(offres, _transports(spark, source_dir), line)


def company_event_calendar(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return analytics.company_event_calendar(_stored(spark, source_dir, "entreprise_nom"), _networking(spark, source_dir), as_of)


def city_opportunities(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    offres = _stored(spark, source_dir, "id", "lieu_travail_libelle", "entreprise_nom")
    exports = _src(spark, source_dir, "event_exports")
    return analytics.city_opportunities(offres, _transports(spark, source_dir), _networking(spark, source_dir), exports, as_of)


def offer_terms_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the descriptions per sector, and how common they are in all."""
    return terms.offer_terms_by_sector(_o(spark, source_dir))


def top_companies_by_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_companies_by_offers(_o(spark, source_dir))


def upcoming_events_per_offer(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    offres = _stored(spark, source_dir, "id", "secteur")
    return analytics.upcoming_events_per_offer(offres, _networking(spark, source_dir), as_of)


def events_per_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.events_per_category_month(_networking(spark, source_dir))


def contract_mix_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.contract_mix_by_sector(_o(spark, source_dir))


def offer_salary_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.offer_salary_by_sector(_o(spark, source_dir))


def sector_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sector_label_variants(_o(spark, source_dir))


def station_city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.station_city_spelling_variants(_transports(spark, source_dir))


# ---------------------------------------------------------------- approximate


def approx_company_sector_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_company_sector_city(_o(spark, source_dir))


def approx_top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_companies(_stored(spark, source_dir, "entreprise_nom"))


def approx_traffic_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_traffic_quantiles_by_city(_transports(spark, source_dir))


# ---------------------------------------------------------------- models


def repeated_vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers that advertise the same vacancy under several ids."""
    columns = ["id", "intitule", "description", "lieu_travail_libelle", "entreprise_nom", "type_contrat"]
    return repeats.repeated_vacancies(_integrated(spark, source_dir).select(columns))


def infer_missing_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return sector_model.infer_missing_sector(_stored(spark, source_dir, "id", "intitule", "entreprise_nom", "secteur"))


def recommend_offers(spark: SparkSession, source_dir: str, as_of=None, sector=None, city=None, k: int | None = None) -> DataFrame:
    columns = ["id", "intitule", "entreprise_nom", "lieu_travail_libelle", "secteur", "salaire_libelle"]
    return recommend.recommend_offers(
        _stored(spark, source_dir, *columns),
        _networking(spark, source_dir),
        _transports(spark, source_dir),
        as_of,
        sector,
        city,
        k,
    )


def recommend_for_seeker(
    spark: SparkSession, source_dir: str, sector: str | None = None, city: str | None = None, as_of=None
) -> DataFrame:
    """All offers ranked for a seeker of ``sector`` who lives in ``city``."""
    offres = _stored(spark, source_dir, "id", "secteur", "lieu_travail_libelle", "salaire_libelle")
    context = analytics.offer_context_summary(offres, _networking(spark, source_dir), _transports(spark, source_dir), as_of)
    return recommend.recommend_for_seeker(offres, context, sector, city)


def resolve_workplace_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.resolve_workplace_city(_o(spark, source_dir), _transports(spark, source_dir))
