"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
writes as Parquet and hands to the next stage.  All stages but the last keep
the columns of ``documents`` and drop the rows that they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.language_id import keep_identified, train
from starloom.llm.near_duplicates import keep_one_of_each
from starloom.llm.packing import packed_pieces
from starloom.llm.quality_rules import keep_good
from starloom.session import Scratch


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    return keep_identified(docs, train(docs))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't outliers within their language and source."""
    return keep_good(docs, Scratch(spark, "quality"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, Scratch(spark, "near-duplicates"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the tokens of each document lie in the packed training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return what the last one gives."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
