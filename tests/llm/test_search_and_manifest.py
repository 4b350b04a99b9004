"""Vector search, ranked search and the dataset manifest against brute force.

Texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.dataset_manifest import fold, manifest, row_digest
from starloom.llm.nearest_vectors import nearest
from starloom.llm.ranked_search import rank_documents
from starloom.session import Scratch

# Nearest vectors ------------------------------------------------------------------


def _vectors(n: int, size: int, seed: int = 1) -> list[tuple[int, list[float]]]:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 10 + 1, size))
    return [(i, (centres[i // 10] + rng.standard_normal(size)).astype(np.float32).tolist()) for i in range(n)]


def _nearest_by_hand(rows, queries, k):
    rows = [(i, np.array(v, float)) for i, v in rows]
    cosine = lambda a, b: float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())))
    out = {}
    for i, v in rows:
        if i in queries:
            scored = sorted((-cosine(v, w), j) for j, w in rows if j != i and len(w) == len(v))
            out[i] = [(j, -s) for s, j in scored[:k]]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


SCHEMA = "vec_id bigint, embedding array<float>, score string"


@pytest.mark.parametrize("parts", [{}, {"slice_vectors": 40, "block_queries": 7}])
def test_every_bucket_probed_gives_the_exact_neighbours(spark, parts):
    rows = _vectors(300, 20)
    # A large group of equal vectors, ties that only the id can break.
    rows += [(1000 + i, rows[3][1]) for i in range(100)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    queries = {i for i, _ in rows if i % 9 == 0}
    got = _found(nearest(df, F.col("vec_id") % 9 == 0, 4, probes=10_000, **parts))
    want = _nearest_by_hand(rows, queries, 4)
    assert {q: [j for j, _ in r] for q, r in got.items()} == {q: [j for j, _ in r] for q, r in want.items()}
    for q in want:
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=0, atol=1e-12)


def test_standard_probes_find_nine_of_ten_neighbours(spark):
    rows = _vectors(3000, 64)
    df = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    got = _found(nearest(df, F.col("vec_id") % 50 == 0, 5))
    want = _nearest_by_hand(rows, set(range(0, 3000, 50)), 5)
    hits = sum(len({j for j, _ in got[q]} & {j for j, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_vectors_without_a_direction_take_no_part(spark):
    odd = [(0, None), (1, []), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    rows = [(6, [1.0, 0.0]), (7, [2.0, 0.0]), (8, [0.0, 1.0]), (9, [1.0, 0.0, 0.0]), (7, [2.0, 0.0])]
    df = spark.createDataFrame([(i, v, None) for i, v in odd + rows], SCHEMA)
    assert _found(nearest(df, F.lit(True), 5)) == {6: [(7, 1.0), (8, 0.0)], 7: [(6, 1.0), (8, 0.0)], 8: [(6, 0.0), (7, 0.0)]}
    assert nearest(df.limit(0), F.lit(True), 5).collect() == []


# Ranked search ----------------------------------------------------------------------

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked_by_hand(docs, queries, k):
    counted = [(i, Counter(t), len(t)) for i, x in docs if i is not None and (t := _terms(x))]
    n, length = len(counted), sum(c for _, _, c in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in {*queries}:
        scored = []
        for i, tf, size in counted:
            m = 25 + 75 * size * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in _terms(text) if t in tf
            )
            scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scored if x[0])[:k], 1)]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été", "straße", "漢字", "a1"]
    text = lambda n: " ".join(draw.choice(words[: draw.choice((5, 60, len(words)))]) for _ in range(n))
    docs = [(i, text(draw.randint(1, 120))) for i in range(900)]
    docs += [(2000 + i, docs[7][1]) for i in range(60)]
    docs += [(3000, None), (3001, ""), (3002, " .,\n"), (3003, text(20_000)), (None, "w1 w2"), (5, "w399 w399"), (5, "w399 w399")]
    queries = [(i, text(draw.randint(1, 30))) for i in range(60)] + [(60, docs[7][1]), (61, None), (62, "unheard"), (63, "W399, w399!"), (63, "W399, w399!"), (64, "été Été")]
    left = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, terms string")
    right = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id bigint, text string, doc_id int")
    got = rank_documents(left, right, 10, Scratch(spark, "test"))
    assert sorted(map(tuple, got.collect())) == _ranked_by_hand(docs, queries, 10)
    assert rank_documents(left.limit(0), right, 10, Scratch(spark, "test")).collect() == []
    assert rank_documents(left, right.limit(0), 10, Scratch(spark, "test")).collect() == []


# Manifest -----------------------------------------------------------------------------


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[a : a + 8])) for a in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_equals_trees_built_by_hand(spark):
    sizes = {None: 3, "": 1, "de": 9, "en": 130, "é": 64, "z": 8}
    rows = [(i, lang, f"text {i}" if i % 7 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "de", "no id"), (5, "en", "text 5"), (5, "en", "text 5")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, lang string, text string, leaf int")
    names = ("doc_id", "lang", "text")
    tree = manifest(df, "lang", "doc_id", {"leaf": row_digest([F.col(c) for c in names])}, Scratch(spark, "test"))
    got = tree.withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()

    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(r[1], []).append(_leaf(r))
    subroots = {lang: _root(leaves) for lang, leaves in groups.items()}
    root = _root([subroots[lang] for lang in sorted(groups, key=lambda x: (x is not None, (x or "").encode()))])
    assert Counter((r.lang, r.leaf) for r in got) == Counter((lang, leaf) for lang, leaves in groups.items() for leaf in leaves)
    assert all(r.subroot == subroots[r.lang] and r.root == r.folded == root for r in got)
    # Another leaf in the same place leads to another root.
    assert tree.where(fold(F.sha2(F.col("leaf"), 256), F.col("path")) == F.col("root")).count() == 0


def test_manifest_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, "en")], "doc_id bigint, lang string")
    digest = {"leaf": row_digest([F.col("doc_id")])}
    (row,) = manifest(df, "lang", "doc_id", digest, Scratch(spark, "test")).collect()
    assert row.leaf == row.subroot == row.root == _sha("1:1") and row.path == []
    assert manifest(df.limit(0), "lang", "doc_id", digest, Scratch(spark, "test")).collect() == []
