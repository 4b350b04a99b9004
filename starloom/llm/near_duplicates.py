"""Near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its five-word shingles; a shingle that occurs
again is told apart by its number of occurrence.  Each sketch samples the few
smallest shingles under one hash order and keeps them in text order, so it is
sensitive to edits and to rearranged text alike.  Documents that share a sketch
are candidates.  Two documents are linked if their aligned shingles make up at
least 0.8 of all shingles of both, and linked documents form a class.

Work stays in proportion to the documents, however large a group of copies is:

* equal texts are one document from the start;
* in a bucket of equal sketches, all documents are compared with one pivot, the
  least edited one, not with each other;
* then documents of a bucket that are still in different classes are compared,
  so that no link between classes is lost, but only where a link is possible:
  two documents have no more in common than the smaller of their overlaps with
  the pivot and the smaller of their remaining shingles, without those that no
  other candidate has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_arrays import text_slices
from starloom.session import Scratch

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 24
SAMPLED = 6
"""Shingles in a sketch.  Long documents of similarity 0.8 share one of 24 sketches with a chance of 0.999."""

SAMPLED_OF_FEW = 4
"""Shingles in a sketch of a document with at most ``FEW`` shingles, where a single edit touches many samples."""

FEW = 50
SPARED = 10
"""Similar documents of which one has at most so many shingles always share a key."""

_RANKS_AT_ONCE = 1 << 20


def text_words(texts: pa.Array) -> list[np.ndarray]:
    """For each text the hashes of its words in lower case, without punctuation; none for a null text."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}\p{M}]+", " ")
    spaced = pc.utf8_trim(spaced, " ")
    split = pc.split_pattern(spaced, " ")
    words = split.flatten().dictionary_encode()
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.indices.to_numpy()]
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)).tolist()
    written = pc.not_equal(spaced, "").to_pylist()
    return [hashes[a : b if some else a] for a, b, some in zip([0, *ends[:-1]], ends, written, strict=True)] if ends else []


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, of the whole text if it is shorter."""
    words = words.astype(np.uint64)
    runs = max(1, len(words) - SHINGLE + 1) if len(words) else 0
    out = np.zeros(runs, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        out = (out ^ words[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _numbered(values: np.ndarray) -> np.ndarray:
    """Tell repeated values apart by how often they occurred before."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return values
    at = np.arange(len(values))
    times = at - np.maximum.accumulate(np.where(new, at, 0))
    out = values.copy()
    out[order] = ranked + times.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    return out


_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    keys = (keys ^ values) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ keys >> np.uint64(31)


def _sampled(labelled: np.ndarray, count: int) -> np.ndarray:
    """For each hash order one key: of the ``count`` smallest shingles, in text order."""
    found = []
    # All orders of a usual text at once, fewer at a time for a very long one.
    for seeds in np.array_split(np.arange(SKETCHES), min(SKETCHES, 1 + SKETCHES * len(labelled) // _RANKS_AT_ONCE)):
        ranks = labelled * _SEEDS[seeds, None]
        ranks ^= ranks >> np.uint64(32)
        ranks *= np.uint64(0xBF58476D1CE4E5B9)
        chosen = np.sort(np.argpartition(ranks, count - 1, axis=1)[:, :count], axis=1)
        keys = (seeds + SKETCHES * count).astype(np.uint64)
        for x in labelled[chosen].T:
            keys = _mixed(keys, x)
        found.append(keys)
    return np.concatenate(found)


def _spared(values: np.ndarray) -> np.ndarray:
    """A key for the document without each few shingles that a similar one may lack.

    Two documents of similarity 0.8 have at least four common shingles for each
    other one.  So no more than a fifth of a document's own are missing in the
    other, and what is left of both is the same sequence.
    """
    size = len(values)
    kept = [np.delete(values, gone) for n in range(size // 5 + 1) for gone in combinations(range(size), n)]
    keys = np.array([len(x) for x in kept], np.uint64)
    for i in range(size):
        more = np.array([i < len(x) for x in kept])
        keys[more] = _mixed(keys[more], np.array([x[i] for x in kept if i < len(x)], np.uint64))
    return keys


def order_sketches(values: np.ndarray) -> np.ndarray:
    """The keys under which a document's shingles meet those of similar documents.

    Short documents get all their near variants, longer ones samples.  The
    ranges overlap by as much as two similar documents can differ in length.
    """
    size, found = len(values), [np.zeros(0, np.uint64)]
    reach = SPARED * 5 // 4
    if 0 < size <= reach:
        found.append(_spared(values))
    if size > SPARED:
        labelled = _numbered(values)
        if size <= FEW:
            found.append(_sampled(labelled, SAMPLED_OF_FEW))
        if size > FEW * 4 // 5 - 1:
            found.append(_sampled(labelled, SAMPLED))
    return np.unique(np.concatenate(found)).view(np.int64)


def aligned(a: list[int], b: list[int], least: float = SIMILARITY) -> float:
    """Aligned share of two sequences: common elements in order over all elements of both.

    The alignment stays in a band as wide as two sequences of similarity
    ``least`` can shift against each other; for less similar ones the result is
    a lower bound.  The columns of the band are bits of one integer, so a row
    takes a few operations.
    """
    if not a or not b:
        return float(not a and not b)
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = int(total - 2 * least / (1 + least) * total) + 1
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    # Places of a frequent element are bits of one integer too, so repetition costs no more.
    frequent = {x: sum(1 << i for i in at) for x, at in places.items() if len(at) > 16}
    width = 2 * band + 1
    full = (1 << width) - 1
    row, common, low = full, 0, -band
    for j, x in enumerate(b):
        if j:
            common += not row & 1
            row = row >> 1 | 1 << (width - 1)
            low += 1
        if matches := places.get(x):
            hits = 0
            if x in frequent:
                hits = (frequent[x] << -low if low < 0 else frequent[x] >> low) & full
            else:
                for i in matches:
                    if 0 <= i - low < width:
                        hits |= 1 << (i - low)
            if hits:
                found = row & hits
                row = ((row + found) | (row - found)) & full
    common += width - row.bit_count()
    return common / (total - common)


def _bucket_rows(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the text, number of shingles and sketches of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                found = [shingles(x) for x in text_words(batch.column(2)[a:b])]
                sizes, keys = pa.array([len(x) for x in found], pa.int32()), pa.array([order_sketches(x) for x in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], sizes, keys], names=["doc_id", "digest", "size", "keys"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.md5(F.col("text").cast("binary")).alias("digest"), "text")
    return rows.mapInArrow(sketch, "doc_id bigint, digest string, size int, keys array<bigint>")


def _words(texts: DataFrame) -> DataFrame:
    """doc, size and the hashes of all words (``words``) for rows of doc, size and text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                words = pa.array([x.view(np.int64) for x in text_words(batch.column(2)[a:b])], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], words], names=["doc", "size", "words"])

    return texts.select("doc", "size", "text").mapInArrow(split, "doc bigint, size int, words array<bigint>")


def _shareable(words: DataFrame) -> DataFrame:
    """doc and ``shared``: how many of its shingles occur in another document of ``words`` too."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = shingles(np.asarray(own.values))
                if len(values):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), doc)), pa.array(_numbered(values).view(np.int64))], names=["doc", "shingle"])

    found = words.select("doc", "words").mapInArrow(numbered, "doc bigint, shingle bigint")
    single = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc")).where("n = 1").groupBy("doc").agg(F.count(F.lit(1)).alias("alone"))
    return words.select("doc", "size").join(single, "doc", "left").select("doc", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[int, bool]:
    """How many shingles two sequences have in common in any order, and whether they align well enough."""
    common = len(np.intersect1d(_numbered(a), _numbered(b), assume_unique=True)) if len(a) and len(b) else 0
    possible = common > 0 and common >= SIMILARITY * (len(a) + len(b) - common)
    return common, possible and aligned(a.tolist(), b.tolist()) >= SIMILARITY


def _compared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (a, b) with their number of common shingles and whether they are similar enough (``linked``).

    Many pairs may share a document, so they are dealt out again by both ids
    before the costly step.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[shingles(np.asarray(x.values)) for x in batch.column(i)] for i in (2, 3)]
            found = [overlap(x, y) for x, y in zip(*sides, strict=True)]
            results = [pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *results], names=["a", "b", "common", "linked"])

    left, right = (words.select(F.col("doc").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "words_a", "words_b").repartition("a", "b")
    return both.mapInArrow(align, "a bigint, b bigint, common int, linked boolean")


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """doc and class (the smallest doc it is linked to, directly or not) for every linked doc.

    Each turn links every doc to the smallest neighbour of its neighbourhood,
    which shortens all paths, until only stars are left.
    """
    edges = scratch.materialize(links.select(F.greatest("a", "b").alias("doc"), F.least("a", "b").alias("to")).where("doc != to").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("to").alias("doc"), F.col("doc").alias("to")))
        least = both.groupBy("doc").agg(F.least(F.min("to"), F.col("doc")).alias("least"))
        # Every neighbour, and the doc itself, now points to the least of the neighbourhood.
        moved = both.join(least, "doc").select(F.col("to").alias("doc"), F.col("least").alias("to")).union(least.select("doc", "least"))
        after = scratch.materialize(moved.where("doc != to").distinct(), "links")
        many = after.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        chained = after.join(after.select(F.col("to").alias("doc")).distinct(), "doc", "left_semi")
        edges = after
        if many.isEmpty() and chained.isEmpty():
            return edges.select("doc", F.col("to").alias("class"))


def _classified(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """doc_id, digest of the text and class_id for every row of ``docs``."""
    sketched = scratch.materialize(_bucket_rows(docs), "sketches")
    texts = sketched.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("keys").alias("keys"))
    # Texts have numbers of their own, as ids may repeat.
    texts = scratch.materialize(texts.withColumn("doc", F.monotonically_increasing_id()), "texts")
    rows = texts.select("doc", "size", F.explode("keys").alias("key"))
    candidates = rows.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "key")
    candidates = scratch.materialize(candidates, "candidates")

    sources = docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null")
    involved = texts.select("doc", "size", "digest", "first").join(candidates.select("doc").distinct(), "doc", "left_semi")
    found = sources.join(involved, F.col("doc_id").eqNullSafe(F.col("first")) & (F.md5(F.col("text").cast("binary")) == F.col("digest")))
    words = scratch.materialize(_words(found.dropDuplicates(["doc"])), "words")
    buckets = candidates.join(_shareable(words), "doc").where(F.col("shared") >= SIMILARITY * F.col("size"))
    buckets = scratch.materialize(buckets, "buckets")

    pivot = F.max(F.struct((F.col("shared") / F.col("size")).alias("rank"), F.col("doc").alias("pivot"))).alias("p")
    placed = buckets.join(buckets.groupBy("key").agg(pivot).select("key", "p.pivot"), "key")
    first = placed.where("doc != pivot").select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct()
    first = scratch.materialize(_compared(first, words), "compared")
    links = first.where("linked").select("a", "b")
    classes = connected(links, scratch)

    # Buckets that still hold several classes: compare across the classes.
    placed = placed.join(first.select(F.col("a").alias("doc"), F.col("b").alias("pivot"), "common"), ["doc", "pivot"], "left")
    placed = placed.withColumn("common", F.coalesce("common", "size")).withColumn("other", F.greatest(F.col("shared") - F.col("common"), F.lit(0)))
    placed = placed.join(classes, "doc", "left").withColumn("class", F.coalesce("class", "doc"))
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("key")
    columns = ["doc", "size", "common", "other", "class"]
    x = scratch.materialize(placed.join(mixed, "key", "left_semi").select("key", *columns), "open")
    y = x.select("key", *[F.col(c).alias(f"{c}_y") for c in columns])
    most = F.least("common", "common_y") + F.least("other", "other_y")
    possible = most >= SIMILARITY * (F.col("size") + F.col("size_y") - most)
    across = x.join(y, (x["key"] == y["key"]) & (F.col("class") < F.col("class_y")) & possible)
    rest = across.select(F.least("doc", "doc_y").alias("a"), F.greatest("doc", "doc_y").alias("b")).distinct()
    links = links.union(scratch.materialize(_compared(rest, words), "compared").where("linked").select("a", "b"))

    classes = scratch.materialize(connected(links, scratch), "classes")
    of_text = texts.select("digest", "first", "doc").join(classes, "doc", "left").withColumn("class", F.coalesce("class", "doc"))
    named = of_text.groupBy("class").agg(F.min("first").alias("class_id"))
    of_text = of_text.join(named, "class").select("digest", "class_id")
    return sketched.select("doc_id", "digest").join(of_text, "digest", "left").select("doc_id", "digest", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicate_classes(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of its class) for every document.

    ``docs`` has doc_id and text; other columns are ignored.  Equal texts,
    empty ones too, are always in one class; a null text is alone.  Texts
    without words are compared as a whole.  Rows with equal doc_id and
    different texts are documents of their own.
    """
    return _classified(docs, scratch).drop("digest")


def keep_one_of_each(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` without near duplicates: one row of each class stays, with the smallest id.

    Rows are told apart by id and text, so a unique text stays even if it
    shares its id with a copy.  Rows without a text all stay.
    """
    row = ["doc_id", "digest"]
    classes = scratch.materialize(_classified(docs, scratch).where("digest is not null"), "members")
    # Texts of one class that share its smallest id are told apart by their digest.
    rows = classes.groupBy("class_id", *row).agg(F.count(F.lit(1)).alias("n"))
    kept = rows.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *row)).alias("k")).select("k.*")
    kept = kept.select(F.col("doc_id").alias("k"), F.col("digest").alias("d"))
    gone = rows.select(*row).join(kept, F.col("doc_id").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left_anti")
    repeated = rows.where("n > 1").select(*row)

    columns = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").cast("bigint").alias("_id"), F.md5(F.col("text").cast("binary")).alias("_text"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_text") == F.col("digest"))
    left = marked.join(gone, same, "left_anti")
    if repeated.isEmpty():
        return left.select("row.*")
    return left.join(repeated, same, "left_anti").unionByName(
        left.join(repeated, same, "left_semi").dropDuplicates(["_id", "_text"])
    ).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "near-duplicates"))
