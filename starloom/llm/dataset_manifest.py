"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group, numbered in order, are hashed in
runs until one node is left, its subroot; the subroots are hashed likewise
into the root.  A node is labelled with the interval of leaf numbers that it
covers.  Which nodes lie above another follows from these labels alone: those
whose intervals contain its own.  A parent's interval less a child's own is
what the child's siblings cover.

Proofs are handed down level by level: a join of nodes and parents on group and
bucket, the interval's start divided by the parents' width, with the
containment checked.  A level has an eighth of the rows of the one below, and
a bucket holds at most eight nodes, so only the leaves' own join is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.session import Scratch

RUN = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each written as its UTF-8 length, a colon and itself; a null as ``-``."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


_NO_PATH = "cast(array() as array<struct<before string, after string>>)"


def _node(lo: Column, hi: Column, digest: Column) -> Column:
    return F.struct(lo.alias("lo"), hi.alias("hi"), digest.alias("digest"))


def node_levels(leaves: DataFrame, scratch: Scratch, *, run: int = RUN) -> list[tuple[int, DataFrame]]:
    """The inner nodes of all trees, level by level from below, each with the width of its intervals.

    ``leaves`` has tree, leaves (how many the tree has), at (the leaf's number,
    from 0) and digest, all non-null.  A node keeps its children, at most
    ``run`` of them.  A tree ends with the level that has one node.
    """
    largest = leaves.agg(F.max("leaves")).first()[0] or 1
    level = leaves.select("tree", "leaves", _node(F.col("at"), F.col("at"), F.col("digest")).alias("node"))
    levels, width = [], 1
    while width < largest:
        children, width = level.where(F.col("leaves") > width), width * run
        runs = children.groupBy("tree", "leaves", F.floor(F.col("node.lo") / width).alias("bucket"))
        parents = runs.agg(F.array_sort(F.collect_list("node")).alias("children"))
        digest = F.sha2(F.array_join(F.col("children.digest"), ""), 256)
        covered = _node(F.col("children")[0]["lo"], F.element_at("children", -1)["hi"], digest)
        levels.append((width, scratch.materialize(parents.withColumn("node", covered), f"nodes-{width}")))
        level = levels[-1][1].select("tree", "leaves", "node")
    return levels


def tree_roots(leaves: DataFrame, levels: list[tuple[int, DataFrame]], *, run: int = RUN) -> DataFrame:
    """One row (tree, digest) for each tree; a lone leaf is its own root."""
    roots = leaves.where("leaves = 1").select("tree", "digest")
    for width, nodes in levels:
        roots = roots.unionByName(nodes.where((F.col("leaves") <= width) & (F.col("leaves") * run > width)).select("tree", "node.digest"))
    return roots


def hand_down(leaves: DataFrame, levels: list[tuple[int, DataFrame]], tops: DataFrame, *, run: int = RUN) -> DataFrame:
    """Add to each leaf the columns of its tree in ``tops``, with its siblings in front of ``path``.

    ``tops`` has tree, path and any other columns.  ``path`` lists for each
    level, from the leaf up, the siblings' digests ``before`` and ``after`` in
    one text each.
    """
    given = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for width, nodes in reversed(levels):
        top = nodes.where((F.col("leaves") <= width) & (F.col("leaves") * run > width)).join(tops, "tree")
        inner = nodes.where(F.col("leaves") > width)
        above = top if above is None else top.unionByName(_attach(inner, above, width * run, given))
    lone = leaves.where("leaves = 1").join(tops, "tree")
    if above is None:
        return lone
    leaf = _node(F.col("at"), F.col("at"), F.col("digest"))
    inner = leaves.where("leaves > 1").withColumn("node", leaf)
    return lone.unionByName(_attach(inner, above, run, given).drop("node"))


def _attach(nodes: DataFrame, parents: DataFrame, width: int, given: list[str]) -> DataFrame:
    """Join nodes to the parents, of intervals ``width`` wide, that contain them, and extend their paths."""
    up = parents.select(
        F.col("tree").alias("_tree"), F.col("bucket").alias("_bucket"), F.col("node").alias("_parent"),
        F.col("children").alias("_siblings"), F.col("path").alias("_above"), *given,
    )
    contained = (F.col("_parent.lo") <= F.col("node.lo")) & (F.col("node.hi") <= F.col("_parent.hi"))
    same_bucket = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("node.lo") / width) == F.col("_bucket"))
    digests = lambda keep: F.array_join(F.transform(F.filter("_siblings", keep), lambda c: c["digest"]), "")
    siblings = F.struct(
        digests(lambda c: c["hi"] < F.col("node.lo")).alias("before"),
        digests(lambda c: c["lo"] > F.col("node.hi")).alias("after"),
    )
    joined = nodes.join(up, same_bucket & contained)
    return joined.select(*nodes.columns, *given, F.concat(F.array(siblings), "_above").alias("path"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def manifest(rows: DataFrame, group: str, order: str, digests: dict[str, Column], scratch: Scratch) -> DataFrame:
    """The tree over all rows: subroot, root and path of each, a tree for each value of ``group``.

    Returns group, order and the columns of ``digests``, of which the first is
    the leaf.  Leaves ascend by ``order``, nulls first, rows that are equal in
    it by their digest; repeated rows are leaves of their own.  Groups ascend
    too, null being the first one.  No rows give none.
    """
    leaf = next(iter(digests))
    # Stored before they are sorted, so that long texts are read and hashed once.
    hashed = scratch.materialize(rows.select(F.col(group).alias("_group"), F.col(order).alias("_order"), *[c.alias(n) for n, c in digests.items()]), "leaves")
    numbered = scratch.materialize(number_rows(hashed, "_number", ["_group", "_order", leaf], scratch, split_ties=True), "numbered")
    # One row for each group.
    groups = numbered.groupBy("_group").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("leaves"))
    named = number_rows(groups, "tree", ["_group"], scratch).withColumnRenamed("_group", "_name")
    leaves = numbered.join(named, F.col("_group").eqNullSafe(F.col("_name"))).drop("_name")
    leaves = leaves.withColumns({"at": F.col("_number") - F.col("_first"), "digest": F.col(leaf)}).drop("_number", "_first")
    levels = node_levels(leaves, scratch)
    subroots = scratch.materialize(tree_roots(leaves, levels), "subroots")
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(subroots.count()).alias("leaves"), (F.col("tree") - 1).alias("at"), "digest")
    top_levels = node_levels(tops, scratch)
    root = tree_roots(tops, top_levels).select("tree", F.col("digest").alias("root"), F.expr(_NO_PATH).alias("path"))
    tops = hand_down(tops, top_levels, root).select((F.col("at") + 1).alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    proved = hand_down(leaves, levels, scratch.materialize(tops, "tops"))
    return proved.select(F.col("_group").alias(group), F.col("_order").alias(order), *digests, "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the way up, from left to right within a level."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the manifest, and whether a changed copy would be noticed.

    The documents that a checksum of their id picks, about a third, are checked
    with their text's capitals A to Z in lower case, all others as they are.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = F.translate("text", _UPPER, _LOWER)
    picked = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    columns = [F.col(c) for c in COLUMNS]
    copy = F.when(picked & F.col("text").rlike("[A-Z]"), row_digest([*columns[:-1], changed]))
    tree = manifest(docs, "lang", "doc_id", {"leaf": row_digest(columns), "changed": copy}, Scratch(spark, "manifest"))
    tree = tree.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
    return tree.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
