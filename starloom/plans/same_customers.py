"""Accounts of the same person, found despite typing errors.

Names are compared only if they can be within two edits.  A text of n
characters is cut into three segments; two edits leave at least one of them
whole, so a text within two edits holds that segment, at most two places from
where it was.  Zip code, length and segment together are the join key.  So the
accounts of a crowded zip code aren't all paired with each other, and no pair
within two edits is lost.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.components import components
from starloom.session import Scratch

EDITS = 2


@F.arrow_udf(T.StringType())
def plain_text(text: pa.Array) -> pa.Array:
    """Text without case and accents: decomposed, combining marks removed, in lower case."""
    return pc.utf8_lower(pc.replace_substring_regex(pc.utf8_normalize(text, "NFD"), r"\p{M}", ""))


def _segments(text: Column, size: Column) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of the EDITS + 1 segments of texts of ``size`` characters."""
    parts = EDITS + 1
    bound = lambda i: F.floor(size * i / parts)
    return [(bound(i) + 1, bound(i + 1) - bound(i)) for i in range(parts)]


def close_pairs(rows: DataFrame, key: str, text: str, group: str) -> DataFrame:
    """Pairs (a, b) of keys, a != b, whose ``text`` is at most EDITS edits apart within the same ``group``.

    Each pair comes once, a being the shorter text's key, or the smaller of two keys.
    """
    sized = rows.where(F.col(text).isNotNull() & F.col(group).isNotNull()).select(
        F.col(key).alias("k"), F.col(text).alias("t"), F.col(group).alias("g"), F.length(text).alias("n")
    )
    own = [F.struct(F.lit(i).alias("i"), F.substring("t", at, size).alias("s")) for i, (at, size) in enumerate(_segments(F.col("t"), F.col("n")))]
    index = sized.select(F.col("k").alias("a"), F.col("t").alias("left"), "g", F.col("n").alias("size"), F.explode(F.array(*own)).alias("p"))
    # A text looks for shorter or equally long ones that are at most EDITS shorter.
    sizes = F.sequence(F.greatest(F.col("n") - EDITS, F.lit(0)), F.col("n"))
    probes = sized.select("k", "t", "g", "n", F.explode(sizes).alias("size"))
    shifts = range(-EDITS, EDITS + 1)
    looks = [
        F.when(at + d >= 1, F.struct(F.lit(i).alias("i"), F.substring("t", F.greatest(at + d, F.lit(1)), size).alias("s")))
        for i, (at, size) in enumerate(_segments(F.col("t"), F.col("size"))) for d in shifts
    ]
    probes = probes.select(F.col("k").alias("b"), F.col("t").alias("right"), "g", "n", "size", F.explode(F.array_distinct(F.array_compact(F.array(*looks)))).alias("p"))
    # Each row became many, which Spark's size estimate doesn't know: without the hint it may broadcast them.
    found = index.join(probes.hint("merge"), ["g", "size", "p"]).where((F.col("size") < F.col("n")) | (F.col("a") < F.col("b")))
    return found.where(F.levenshtein("left", "right", EDITS) >= 0).select("a", "b").distinct()


def same_customers(accounts: DataFrame, scratch: Scratch) -> DataFrame:
    """Each account (cust_id) with its group's smallest cust_id and number of accounts.

    Accounts are linked by an equal e-mail address, or by an equal zip code
    with name and place at most two edits apart each; links are followed
    through other accounts.  Case and accents don't count, and a null is equal
    to nothing.  Accounts that agree in all of name, zip code and place are
    compared as one.
    """
    plain = scratch.materialize(
        accounts.select("cust_id", *[plain_text(c).alias(c) for c in ("full_name", "e_mail", "place_name")], "zip"), "accounts"
    )
    first = lambda *by: plain.dropna(subset=[*by]).groupBy(*by).agg(F.min("cust_id").alias("first"))
    by_mail = plain.join(first("e_mail"), "e_mail").select("cust_id", "first")
    alike = scratch.materialize(first("full_name", "zip", "place_name"), "alike")
    by_copy = plain.join(alike, ["full_name", "zip", "place_name"]).select("cust_id", "first")
    pairs = close_pairs(alike, "first", "full_name", "zip")
    place = alike.select("first", "place_name")
    pairs = pairs.join(place.toDF("a", "left"), "a").join(place.toDF("b", "right"), "b").where(F.levenshtein("left", "right", EDITS) >= 0)
    links = by_mail.unionByName(by_copy).unionByName(pairs.select(F.col("a").alias("cust_id"), F.col("b").alias("first")))
    groups = components(links, scratch)
    named = plain.select("cust_id").join(groups, F.col("cust_id") == F.col("node"), "left").select("cust_id", F.coalesce("component", "cust_id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return named.join(sizes, "group_id").select("cust_id", "group_id", "accounts")
