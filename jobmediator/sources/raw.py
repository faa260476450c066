"""Readers for the raw job-market sources.

Each source arrives in one of two forms: as Parquet tables that keep the raw
shape (one file or folder per source, under a common folder), or as the
original files (JSON array, JSON envelopes, comma CSV, semicolon CSV).  Both
paths give the same DataFrame: a declared schema, never inference, so a
missing key or an odd first record cannot change the types.
"""

from __future__ import annotations

import csv
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobmediator import schemas
from jobmediator.sources.fs import data_files, exists, first_line


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source stored under ``source_dir``: as Parquet, or else as
    the original file or folder of files (``offer_feed_flat.json``,
    ``offer_feed_pages.json``, ``event_exports.csv``, ``station_traffic.csv``).

    Only the declared columns are selected, so an extra column in the files
    is ignored and column pruning still reaches the scan; a declared column
    the files lack (a feed that never sends a key) reads as NULL.  Fields of
    nested columns are matched by name too, whatever their order in the files.
    """
    if name in ORIGINALS and not exists(spark, table_path(source_dir, name)):
        suffix, read = ORIGINALS[name]
        original = os.path.join(source_dir, f"{name}.{suffix}")
        if exists(spark, original):
            return read(spark, original)
    schema = schemas.RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    nested = {f.name: f for f in schema.fields if isinstance(f.dataType, (ArrayType, StructType))}
    if nested:  # a cast would match fields by position; reading with the declared type does so by name
        stored = StructType([nested.get(f.name, f) for f in df.schema.fields])
        df = spark.read.schema(stored).parquet(table_path(source_dir, name))
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_offers_flat_json(spark: SparkSession, path: str) -> DataFrame:
    """Feed A: a (pretty-printed) top-level JSON array of flat offers.

    ``multiLine`` is needed because the array spans many lines; such files
    cannot be split, so the source scales by file count (pass a folder or glob).
    A numeric ``id`` is read as its text because the schema declares a string.
    A malformed file raises an error when it is read.
    """
    return (
        spark.read.schema(schemas.OFFER_FEED_FLAT)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_offer_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Feed B: one JSON envelope per file (or a JSON array of envelopes).

    A missing nested object and an explicit ``null`` both read as NULL; a
    malformed file raises an error when it is read.
    """
    return (
        spark.read.schema(schemas.OFFER_FEED_PAGES)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
    )


def _read_csv_by_name(spark: SparkSession, path: str, sep: str, names: list[str], header_map: dict | None) -> DataFrame:
    """A CSV file, or a folder of them, with the columns ``names`` as text.

    Each file is read by its own header, so files may order their columns
    differently; files with equal headers are read together.  An unquoted empty
    cell is NULL, a quoted one empty text.  A name that a header lacks is NULL,
    except the first one, the key.  A record with too many or too few cells
    fails the read, unless it has only a first cell: ingestion sets such lines
    aside.
    """
    headers: dict[str, list[str]] = {}
    for file in data_files(spark, path):
        line = first_line(spark, file)
        if line:
            headers.setdefault(line, []).append(file)
    source = {dst: src for src, dst in header_map.items()} if header_map else {c: c for c in names}
    parts = []
    for line, files in headers.items():
        found = next(csv.reader([line.removeprefix("\ufeff")], delimiter=sep))
        wanted = [source.get(name) for name in names]
        if wanted[0] not in found or any(found.count(w) > 1 for w in wanted):
            raise ValueError(f"{files[0]}: the header lacks {wanted[0]!r} or repeats a column")
        cells = [f"c{i}" for i in range(len(found))]
        rows = (
            spark.read.schema(", ".join(f"{c} string" for c in [*cells, "malformed"]))
            .options(header=True, sep=sep, quote='"', escape='"', multiLine=True, mode="PERMISSIVE")
            .options(columnNameOfCorruptRecord="malformed", columnPruning=False, nullValue="\0")
            .csv(files)
        )
        broken = F.col("malformed").isNotNull() & F.coalesce(*cells[1:], F.lit(None).cast("string")).isNotNull()
        message = F.concat(F.lit("a record has another number of cells than its header: "), F.substring("malformed", 1, 200))
        rows = rows.where(F.when(broken, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
        cell = lambda w: F.col(cells[found.index(w)]) if w in found else F.lit(None).cast("string")
        parts.append(rows.select(*[cell(w).alias(name) for w, name in zip(wanted, names)]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in names))
    return reduce(DataFrame.unionByName, parts)


def read_event_export_csv(spark: SparkSession, path: str, header_map: dict | None = None) -> DataFrame:
    """The events export: comma CSV with a header, doubled quotes and
    newlines inside quoted fields.

    ``header_map`` renames export headers to the raw column names
    (``events.results.id`` -> ``event_id`` and so on).  Trailer lines with a
    single field read as records whose other columns are NULL, which ingestion
    treats as banners.
    """
    return _read_csv_by_name(spark, path, ",", schemas.EVENT_EXPORT_COLUMNS, header_map)


def read_station_traffic_csv(spark: SparkSession, path: str, header_map: dict | None = None) -> DataFrame:
    """The station-traffic file: semicolon CSV with a header, maybe after a
    byte-order mark."""
    names = sorted(schemas.STATION_TRAFFIC_COLUMNS, key=lambda c: c != "station")
    return _read_csv_by_name(spark, path, ";", names, header_map).select(*schemas.STATION_TRAFFIC_COLUMNS)


# Header names of the original exports, mapped to the raw column names.
EVENT_EXPORT_HEADERS = {
    "events.results.id": "event_id",
    "events.results.name": "event_name",
    "events.results.timezone": "timezone",
    "events.results.tickets_url": "tickets_url",
    "events.results.start_date": "start_date",
    "events.results.start_time": "start_time",
    "events.results.end_date": "end_date",
    "events.results.url": "event_url",
    "events.results.summary": "summary",
    "events.results.is_online_event": "is_online_event",
    "events.results.primary_venue.address.city": "venue_city",
    "events.results.ticket_availability.is_free": "is_free",
    "events.pagination.page_number": "page_number",
    "suggested_categories[0].id": "category_id",
    "suggested_categories[0].name": "category_name",
}

STATION_TRAFFIC_HEADERS = {
    "Rang": "rang",
    "Réseau": "reseau",
    "Station": "station",
    "Trafic": "trafic",
    "Correspondance_1": "correspondance_1",
    "Correspondance_2": "correspondance_2",
    "Correspondance_3": "correspondance_3",
    "Correspondance_4": "correspondance_4",
    "Correspondance_5": "correspondance_5",
    "Ville": "ville",
    "Arrondissement pour Paris": "arrondissement",
}

# The original form of each source: file suffix and reader.
ORIGINALS = {
    "offer_feed_flat": ("json", read_offers_flat_json),
    "offer_feed_pages": ("json", read_offer_pages_json),
    "event_exports": ("csv", lambda spark, path: read_event_export_csv(spark, path, EVENT_EXPORT_HEADERS)),
    "station_traffic": ("csv", lambda spark, path: read_station_traffic_csv(spark, path, STATION_TRAFFIC_HEADERS)),
}
