"""Change application against a plain sequential replay of the feed."""

import os

import pytest

from conftest import data_dir
from jobmediator import jobs, schemas
from jobmediator.plans import changes, companies, ingest

VALID = {"INSERT", "UPDATE", "DELETE"}


def replay(start_rows, change_rows):
    """Apply changes one by one in seq order; also collect applied renames and links."""
    table = {r["id"]: tuple(r[c] for c in schemas.OFFER_COLUMNS) for r in start_rows if r["id"] is not None}
    anonymous = [tuple(r[c] for c in schemas.OFFER_COLUMNS) for r in start_rows if r["id"] is None]
    seen, renames = set(), []
    for c in sorted(change_rows, key=lambda r: r["seq"]):
        if c["action"] not in VALID or c["seq"] in seen:
            continue
        seen.add(c["seq"])
        i = c["id"]
        new = tuple(c[k] for k in schemas.OFFER_COLUMNS)
        if c["action"] == "INSERT":
            table[i] = new
        elif c["action"] == "UPDATE":
            if i in table:
                old_name = table[i][4]
                if old_name is not None and old_name != new[4]:
                    renames.append((c["seq"], old_name, new[4]))
                table[i] = new
        else:
            table.pop(i, None)
    return list(table.values()) + anonymous, renames


@pytest.fixture(scope="module")
def odd(spark):
    d = data_dir("odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-rows tables")
    integrated = jobs._integrated(spark, d)
    offres = ingest.offres_table(integrated)
    chg = jobs._changes(spark, d)
    final, renames = replay(offres.collect(), chg.collect())
    return integrated, offres, chg, final, renames


def test_apply_changes_equals_replay(spark, odd):
    _, offres, chg, final, _ = odd
    got = sorted((tuple(r) for r in changes.apply_changes(offres, chg).collect()), key=repr)
    assert got == sorted(final, key=repr)


def test_company_table_equals_replay(spark, odd):
    integrated, offres, chg, final, renames = odd
    ent = {r["nom"]: r["url"] for r in companies.company_dimension(integrated).collect()}
    winner = {}
    for seq, old, new in sorted(renames):
        winner.setdefault(old, new)
    renamed = [(winner.get(n, n) if n in winner else n, u) for n, u in ent.items()]
    names = {r[4] for r in final if r[4] is not None}
    expected = {}
    for n in names:
        urls = [u for m, u in renamed if m == n and u is not None]
        expected[n] = min(urls) if urls else None
    got = {r["nom"]: r["url"] for r in changes.company_table_after_changes(offres, companies.company_dimension(integrated), chg).collect()}
    assert got == expected


def test_rename_groups_equal_union_find(spark, odd):
    _, offres, chg, _, renames = odd
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, a, b in renames:
        if b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in members.values() for x in g}
    got = {r["entreprise_nom"]: (r["groupe"], r["taille"]) for r in changes.rename_groups(offres, chg).collect()}
    assert got == expected


def test_offers_as_of_after_everything_equals_apply(spark, odd):
    _, offres, chg, final, _ = odd
    got = sorted((tuple(r) for r in changes.offers_as_of(offres, chg, "2100-01-01T00:00:00Z").collect()), key=repr)
    assert got == sorted(final, key=repr)
