"""Ranked search over posting lists that are blocked by document similarity.

A score is a sum over a query's terms: the term's weight, from the number of
documents that hold it, times how much it counts in the document, given the
document's length.  Both follow BM25 and are exact integers, so that any order
of work gives the same ranking.

Documents are dealt to shards.  In a shard, each term's posting list is
clustered by the similarity of its documents, and each block of a list keeps
the largest value that any of its documents has for any term: a summary that
bounds the score of every document in the block for every query.  A query takes
its terms' lists in turn, the most valuable first, and skips the blocks whose
bound is below the score of its k-th best document so far.  It stops when the
terms that are left can't lift a document above that score.  The best of all
shards are then merged; weights and lengths come from the whole corpus, so the
merged ranking is exact.

Only terms that some query holds are indexed.  Documents are filtered by a bit
map of their checksums, whose size is fixed, so that nothing that grows with
the queries is sent to the tasks.  Queries stream past a shard's index.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sorted_runs import sorted_runs
from starloom.session import Scratch

SHARD_POSTINGS = 1_000_000
"""Bounds a shard's index and the summaries of its blocks, which a worker holds."""

BLOCK_DOCUMENTS = 32
SKETCH_WIDTH = 16
"""Dimensions in which documents are compared when a posting list is clustered."""

FILTER_BITS = 22
LENGTH_SHARE = 75
"""Percent of the length correction that follows a document's length."""

# Bytes to terms: letters A to Z in lower case, other ASCII but digits and letters as spaces.
_TO_TERMS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def _terms(text: str | None) -> list[bytes]:
    return text.encode().translate(_TO_TERMS).split() if text else []


def term_counts(rows: DataFrame, key: str, wanted: bytes | None = None) -> DataFrame:
    """Per row with a term: key, n (all its terms), terms (distinct, joined by spaces) and counts.

    ``wanted`` is a bit map of 2**FILTER_BITS bits; terms whose checksum has no
    bit there are left out of terms and counts, but count in n.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask, crc = (1 << FILTER_BITS) - 1, zlib.crc32
        for batch in batches:
            keys, sizes, terms, counts = [], [], [], []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                found = _terms(text.as_py())
                if not found:
                    continue
                tally = Counter(found)
                if wanted is not None:
                    tally = {t: c for t, c in tally.items() if wanted[(h := crc(t) & mask) >> 3] >> (h & 7) & 1}
                keys.append(key.as_py())
                sizes.append(len(found))
                terms.append(b" ".join(tally))
                counts.append(np.fromiter(tally.values(), np.int32, len(tally)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, batch.column(0).type), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()).cast(pa.string()), _lists(counts, pa.int32())],
                names=["key", "n", "terms", "counts"],
            )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(count, f"key {kind}, n bigint, terms string, counts array<int>")


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts) if parts else [], kind))


def _flat_terms(terms: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all rows in a row, and where each row's begin; no row's terms are empty."""
    split = pc.split_pattern(terms, " ")
    return split.flatten().dictionary_encode(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).astype(np.int64)


class Shard:
    """Documents of one shard as rows of (term, value), with blocked posting lists made on first use."""

    def __init__(self, ids: np.ndarray, terms: pa.Array, counts: np.ndarray, corrections: np.ndarray):
        flat, self.starts = _flat_terms(terms)
        self.ids, self.term = ids, flat.indices.to_numpy().astype(np.int32, copy=False)
        self.number = {t: i for i, t in enumerate(flat.dictionary.to_pylist())}
        self.doc = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(self.starts))
        counts = counts.astype(np.int64)
        # How much each term counts in its document, before the term's weight: at most a million.
        self.value = (1_000_000_000 * counts // (1000 * counts + 8 * corrections[self.doc])).astype(np.int32)
        by_term = np.argsort(self.term, kind="stable")
        self.postings = self.doc[by_term]
        self.lists = np.searchsorted(self.term[by_term], np.arange(len(self.number) + 1))
        self.largest = np.maximum.reduceat(self.value[by_term], self.lists[:-1]).astype(np.int64) if len(by_term) else np.zeros(0, np.int64)
        turn = np.random.default_rng(0).standard_normal((len(self.number), SKETCH_WIDTH)).astype(np.float32)
        self.sketch = np.zeros((len(ids), SKETCH_WIDTH), np.float32)
        for a in range(0, len(self.term), 1_000_000):
            part = slice(a, a + 1_000_000)
            np.add.at(self.sketch, self.doc[part], turn[self.term[part]] * self.value[part, None].astype(np.float32))
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-30)
        self.blocks: dict[int, tuple[np.ndarray, ...]] = {}

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all (term, value) of some documents, and where each document's begin."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        return np.repeat(self.starts[docs] - ends + sizes, sizes) + np.arange(ends[-1]), ends - sizes

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        places, begin = self._entries(docs)
        return np.add.reduceat(self.value[places] * weights[self.term[places]], begin)

    def blocked(self, term: int) -> tuple[np.ndarray, ...]:
        """A posting list's documents by block, the blocks' ends, and their summaries.

        Documents go to the most similar of evenly drawn members of the list.
        A summary is a sparse row: its terms, their largest values, its start.
        """
        if term not in self.blocks:
            docs = self.postings[self.lists[term] : self.lists[term + 1]]
            centres = self.sketch[docs[:: BLOCK_DOCUMENTS]]
            block = np.concatenate([(self.sketch[docs[a : a + 4096]] @ centres.T).argmax(axis=1) for a in range(0, len(docs), 4096)])
            order = np.argsort(block, kind="stable")
            docs, (found, sizes) = docs[order], np.unique(block, return_counts=True)
            places, begin = self._entries(docs)
            owner = np.repeat(np.repeat(np.arange(len(found)), sizes), np.diff([*begin, len(places)]))
            key = owner * len(self.number) + self.term[places]
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            top = np.maximum.reduceat(self.value[places][order], first)
            owner, coordinate = np.divmod(key[first], len(self.number))
            self.blocks[term] = docs, np.cumsum(sizes), coordinate.astype(np.int32), top, np.searchsorted(owner, np.arange(len(found)))
        return self.blocks[term]

    def best(self, terms: list[str], counts: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents with a score above 0, equal scores by id."""
        known = [(self.number[t], c * w) for t, c, w in zip(terms, counts, weights, strict=True) if w > 0 and t in self.number]
        query = np.zeros(len(self.number), np.int64)
        for term, weight in known:
            query[term] = weight
        lists = sorted((t for t, _ in known), key=lambda t: -int(query[t] * self.largest[t]))
        left = np.cumsum([int(query[t] * self.largest[t]) for t in reversed(lists)])[::-1]
        seen = np.zeros(len(self.ids), bool)
        docs, found, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for term, possible in zip(lists, left, strict=True):
            if possible < least:
                break
            members, ends, coordinate, top, begin = self.blocked(term)
            bounds = np.add.reduceat(top * query[coordinate], begin)
            order = np.argsort(-bounds, kind="stable")
            at, step = 0, 4
            while at < len(order) and bounds[order[at]] >= least:
                some = order[at : at + step]
                some = some[bounds[some] >= least]
                at, step = at + step, step * 2
                new = np.concatenate([members[ends[b - 1] if b else 0 : ends[b]] for b in some])
                new = new[~seen[new]]
                if not len(new):
                    continue
                seen[new] = True
                docs, found = np.concatenate([docs, new]), np.concatenate([found, self.scores(new, query)])
                keep = np.lexsort((self.ids[docs], -found))[:k]
                docs, found = docs[keep], found[keep]
                if len(found) == k:
                    least = max(int(found[-1]), 1)
        return self.ids[docs[found > 0]], found[found > 0]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int, scratch: Scratch, *, query_id: str = "item_id") -> DataFrame:
    """The k highest-scoring documents (doc_id, text) for each query (``query_id``, text).

    Returns the query's id, rank (from 1), doc_id and score.  Terms are runs of
    ASCII letters and digits and of all other characters beyond ASCII; only A
    to Z lose their case.  A term that a query repeats counts as often.  Null
    texts have no terms; queries without a match have no rows.  Repeated rows
    of ``docs`` are documents of their own; repeated rows of ``queries`` count
    once.  Rows of ``docs`` with a null id are left out.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    queries = queries.select(F.col(query_id).alias("query"), "text").distinct()
    asked = scratch.materialize(term_counts(queries, "query").withColumn("number", F.monotonically_increasing_id()), "queries")
    pairs = F.arrays_zip(F.split("terms", " ").alias("term"), F.col("counts").alias("count"))
    asked_terms = asked.select("number", F.explode(pairs).alias("t")).select("number", "t.term", "t.count")

    # At most 2**FILTER_BITS bits, whatever the number of queries.
    bits = bytearray(1 << FILTER_BITS >> 3)
    for (h,) in asked_terms.select((F.crc32(F.encode("term", "utf-8")) % (1 << FILTER_BITS)).cast("int")).distinct().toLocalIterator():
        bits[h >> 3] |= 1 << (h & 7)

    counted = scratch.materialize(term_counts(docs.where("doc_id is not null"), "doc_id", bytes(bits)), "documents")
    total = counted.agg(F.count(F.lit(1)), F.sum("n"), F.sum(F.size("counts"))).first()
    number, length, postings = (int(x or 0) for x in total)
    holding = counted.where("terms != ''").select(F.explode(F.split("terms", " ")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(number)) + 2) / (2 * F.col("df").cast("double") + 1))).cast("bigint")
    weighted = asked_terms.join(holding, "term").groupBy("number").agg(F.collect_list(F.struct("term", "count", weight.alias("weight"))).alias("t"))

    shards = max(-(-postings // SHARD_POSTINGS), spark.sparkContext.defaultParallelism)
    correction = F.lit(100 - LENGTH_SHARE) + F.expr(f"({LENGTH_SHARE}L * n * {number}L) div {max(length, 1)}L")
    kept = counted.where("terms != ''").select(
        F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), F.col("key").cast("bigint").alias("id"), "terms",
        "counts", F.array(correction).alias("weights"),
    )
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    sent = weighted.select(
        every_shard, F.lit(1).alias("kind"), F.col("number").alias("id"), F.array_join("t.term", " ").alias("terms"),
        F.col("t.count").alias("counts"), F.col("t.weight").alias("weights"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, shard = None, [], None
        for (number, kind), batch in sorted_runs(batches, 2):
            if number != current:
                current, held, shard = number, [], None
            if kind == 0:
                held.append(batch)
                continue
            if not held and shard is None:
                continue
            if shard is None:
                ids, terms, counts, weights = (pa.concat_arrays([b.column(i) for b in held]) for i in (2, 3, 4, 5))
                shard, held = Shard(ids.to_numpy(), terms, counts.flatten().to_numpy(), weights.flatten().to_numpy()), []
            found = []
            for query, terms, counts, weights in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5)), strict=True):
                ids, scores = shard.best(terms.split(" "), counts, weights, k)
                found.append((np.full(len(ids), query), ids, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], names=["number", "doc_id", "score"])

    dealt = kept.unionByName(sent).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "kind")
    hits = dealt.mapInArrow(search, "number bigint, doc_id bigint, score bigint")
    # At most k rows for each query and shard come together here.
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "doc_id", "score")))
    top = hits.groupBy("number").agg(F.slice(best, 1, k).alias("hits"))
    named = top.join(asked.select("number", F.col("key").alias(query_id)), "number").select(query_id, F.posexplode("hits").alias("at", "hit"))
    return named.select(query_id, (F.col("at") + 1).alias("rank"), "hit.doc_id", "hit.score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, items, 10, Scratch(spark, "ranked-search"))
