"""Fingerprint groups, the data set manifest and vector clusters, against plain
Python over small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from jobmediator.llm.clustering import cluster_vectors, nearest, transform
from jobmediator.llm.corpus import stage
from jobmediator.llm.manifest import fold_proof, leaf, with_proofs
from jobmediator.llm.simhash import near_links, similar_documents
from jobmediator.operators.graph import connected_components

from .test_texts import random_texts


def components(prints, most):
    """Smallest member reachable from each fingerprint, pair by pair."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= most and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_components(spark):
    texts = random_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "y")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string, entry string"), n=4).collect()
    prints = {}
    for i, text in enumerate(texts):
        words = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in (text or "").encode().split()]
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = components(set(prints.values()), 4)
    expected = {i: (p, min(j for j, q in prints.items() if group[q] == group[p])) for i, p in prints.items()}
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found}
    assert len(found) == len(rows) and got.pop(None) == expected[0]
    assert got == expected


@pytest.mark.parametrize("count, entry", [(3, 20_000), (2, 20_000), (3, 7)])
def test_links_between_close_fingerprints(spark, count, entry):
    r = random.Random(4)
    # Dense families, chains, and unrelated fingerprints.
    prints = {r.getrandbits(64) for _ in range(100)}
    for _ in range(3):
        centre = r.getrandbits(64)
        bits = r.sample(range(64), 12)
        prints |= {centre ^ sum(1 << b for b in r.sample(bits, r.randrange(7))) for _ in range(80)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = near_links(stage(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), "test"), 4, count, entry)
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links.collect())
    unsigned = lambda x: x % (1 << 64)
    found = {}
    for node, component in connected_components(links).collect():
        found.setdefault(component, set()).add(unsigned(node))
    expected = {}
    for p, root in components(prints, 4).items():
        expected.setdefault(root, set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(sorted(s) for s in expected.values() if len(s) > 1)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle(hashes):
    """Root, and per leaf its siblings by level as (before, after)."""
    proofs, place = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, p in enumerate(place):
            start = p // 16 * 16
            proofs[i].append(("".join(hashes[start:p]), "".join(hashes[p + 1 : start + 16])))
        hashes = [sha(*hashes[k : k + 16]) for k in range(0, len(hashes), 16)]
        place = [p // 16 for p in place]
    return hashes[0], proofs


def test_manifest_equals_a_tree_built_by_hand(spark):
    r = random.Random(2)
    sizes = {None: 1, "": 3, "a": 17, "b": 300, "Z": 16, "é": 33, **{f"s{i}": 1 for i in range(20)}}
    rows = [(i, s, r.choice(["Text", None, "", "é" * 40])) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    r.shuffle(rows)
    rows += [(5, "a", "other"), (None, "a", "Text"), rows[0], rows[0]]  # repeated and missing keys
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(7)
    documents = documents.withColumns({"leaf": leaf("doc_id", "source", "text"), "root": leaf("text")})
    found = with_proofs(documents, "source", "doc_id", "leaf").withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(part, row))))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: merkle([h for *_, h in sorted(trees[s])]) for s in order}
    root, above = merkle([built[s][0] for s in order])
    expected = []
    for s, upper in zip(order, above):
        for (*_, h), proof in zip(sorted(trees[s]), built[s][1]):
            expected.append((h, built[s][0], root, proof + upper))
    got = [(x["leaf"], x["subroot"], x["root"], [tuple(p) for p in x["proof"]]) for x in found]
    assert sorted(got) == sorted(expected)
    assert all(x["folded"] == root for x in found)


def test_manifest_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, source string, leaf string")
    assert with_proofs(none, "source", "doc_id", "leaf").count() == 0


def test_nearest_centroid_is_exact():
    r = np.random.default_rng(1)
    matrix = transform(64)
    assert (matrix @ matrix.T == 64 * np.eye(64, dtype=np.int64)).all()
    vectors, centroids = r.integers(-9, 9, (500, 64)), r.integers(-9, 9, (20, 64))
    centroids[7], centroids[11] = centroids[3], vectors[0]  # ties and a distance of zero
    all_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    chosen, distance = nearest(vectors @ matrix.T, centroids @ matrix.T)
    assert (chosen == all_distances.argmin(axis=1)).all()
    assert (distance == 64 * all_distances.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    r = random.Random(8)
    vectors = {i: [float(np.float32(r.gauss(i % 7, 0.4))) for _ in range(64)] for i in range(300)}
    odd = [(300, None), (301, [1.0] * 63), (302, [None] + [0.0] * 63), (303, [float("nan")] + [0.0] * 63), (304, [float("inf")] * 64), (305, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").selectExpr("*", "1 AS cluster")
    found, centroids = cluster_vectors(table, clusters=9, rounds=5)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = [whole[i] for i in sorted(whole, key=lambda i: sha(f"2:{i}"))[:9]]
    nearest_to = lambda v: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(expected))
    for _ in range(5):
        members = {}
        for v in whole.values():
            members.setdefault(nearest_to(v)[1], []).append(v)
        expected = [sum(members[k]) // len(members[k]) if k in members else c for k, c in enumerate(expected)]
    assert [list(c) for c in expected] == centroids
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found.collect()} == {i: nearest_to(v) for i, v in whole.items()}
    nothing, none = cluster_vectors(table.where("vec_id > 299"))
    assert nothing.count() == 0 and none == []
