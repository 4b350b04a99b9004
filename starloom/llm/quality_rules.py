"""Quality rules whose limits follow the data of each language and source.

Fixed cut-offs suit one kind of text and harm another.  Here mergeable quantile
sketches describe how a few measures spread within each (lang, source); a text
fails when it lies far outside its own group.  A group too small to judge by
borrows the merged sketch of its language, and a small language that of all.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import Scratch

SPACE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
"""Words in a passage that counts as repeated."""
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_GROUP = 200
"""Texts that a group needs for limits of its own."""
SKETCH_SIZE = 400
FENCE = 3.0
"""Spreads beyond the upper (or below the lower) quartile at which a text fails."""


@dataclass(frozen=True)
class Measure:
    """A ratio of two counts; ``least_spread`` keeps uniform groups from having no tolerance."""

    name: str
    top: str
    bottom: str
    least_spread: float
    both_sides: bool = False

    def value(self) -> Column:
        return F.col(self.top) / F.greatest(F.col(self.bottom), F.lit(1))


MEASURES = (
    Measure("chars_per_word", "word_chars", "n_words", 0.5, both_sides=True),
    Measure("symbols_per_word", "n_symbols", "n_words", 0.05),
    Measure("repeated_lines", "n_dup_lines", "n_lines", 0.15),
    Measure("repeated_words", "n_repeat_words", "n_words", 0.08),
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts and ``base_failed`` to documents; a null text counts as empty.

    Columns of ``docs`` with the same names are replaced.  Repeated passages
    are found by the hashes of all windows of eight words: only texts in which
    a hash recurs have theirs sorted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    own = docs.drop(*COUNTS, "base_failed").columns
    keep = lambda *more: [*(F.col(f"`{c}`") for c in own), *more]
    step = docs.select(*keep(F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"), lines.alias("_lines"), F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols")))
    done = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines"]
    step = step.select(*keep(
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    ))
    window = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW), window))
    step = step.select(*keep(*done, windows.alias("_windows")))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    recurs = F.size(F.array_distinct("_windows")) < F.size("_windows")
    step = step.select(*keep(*done, F.when(recurs, placed).alias("_placed")))
    same = lambda x, k: F.coalesce(F.get("_placed", k)["h"] == x["h"], F.lit(False))
    again = F.filter("_placed", lambda x, k: same(x, k - 1) | same(x, k + 1))
    step = step.select(*keep(*done, F.array_sort(F.transform(again, lambda x: x["i"])).alias("_starts")))
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate("_starts", start, lambda a, i: F.struct(
        (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words"), i.alias("last")
    ), lambda a: a["words"])
    step = step.select(*keep(*done, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return step.withColumn("base_failed", failed)


def group_limits(counted: DataFrame) -> DataFrame:
    """One row per (lang, source) with the limits of each measure, ``<measure>_low`` and ``<measure>_high``.

    Sketches are built within each partition and merged, so a source that
    holds most rows is no heavier for one task than any other.
    """
    names = [m.name for m in MEASURES]
    groups = counted.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(m.value(), SKETCH_SIZE).alias(m.name) for m in MEASURES]
    )
    merged = lambda suffix: [F.sum("texts").alias(f"texts_{suffix}"), *[F.kll_merge_agg_double(n).alias(f"{n}_{suffix}") for n in names]]
    languages = groups.groupBy("lang").agg(*merged("lang")).withColumnRenamed("lang", "_lang")
    everything = groups.agg(*merged("all")).select(F.struct("*")).scalar()
    wide = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("_all", everything).select("*", "_all.*")
    fits = lambda n: (
        F.when(F.col("texts") >= LEAST_GROUP, F.col(n)).when(F.col("texts_lang") >= LEAST_GROUP, F.col(f"{n}_lang")).otherwise(F.col(f"{n}_all"))
    )
    limits = []
    for m in MEASURES:
        low, high = (F.kll_sketch_get_quantile_double(fits(m.name), F.lit(q)) for q in (0.25, 0.75))
        spread = FENCE * F.greatest(high - low, F.lit(m.least_spread))
        limits += [(low - spread if m.both_sides else F.lit(float("-inf"))).alias(f"{m.name}_low"), (high + spread).alias(f"{m.name}_high")]
    return wide.select("lang", "source", *limits)


def judge(counted: DataFrame, scratch: Scratch) -> DataFrame:
    """The verdict ``kept`` for counted documents.

    ``counted`` has the counts, lang and source; a null lang or source is a
    group of its own.  It is stored once and read for both the limits and the
    verdict.
    """
    counted = scratch.materialize(counted, "counts")
    limits = group_limits(counted).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[f"{m.name}_{side}" for m in MEASURES for side in ("low", "high")])
    fits = ~F.col("base_failed")
    for m in MEASURES:
        fits &= m.value().between(F.col(f"{m.name}_low"), F.col(f"{m.name}_high"))
    own = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    judged = counted.join(limits, own, "left")
    return judged.select(*[F.col(f"`{c}`") for c in counted.columns if c != "kept"], F.coalesce(fits, F.lit(False)).alias("kept"))


def keep_good(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs`` unchanged."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text", "lang", "source")
    return judge(with_counts(inner).drop("text"), scratch).where("kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    judged = judge(with_counts(docs).drop("text"), Scratch(spark, "quality"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
