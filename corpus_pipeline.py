"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on the documents that the stages
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.benchmark_overlap import find_benchmark_items
from pharmaspark.llm.exact_duplicates import group_exact_duplicates
from pharmaspark.llm.near_duplicates import near_duplicate_groups
from pharmaspark.llm.piece_encoding import encode_and_verify
from pharmaspark.llm.pieces import model_bytes
from pharmaspark.llm.scratch import Scratch
from pharmaspark.llm.toxicity import score_toxicity
from pharmaspark.sources.tables import table


def without(docs: DataFrame, rejected: DataFrame, stage: str, id: str = "doc_id") -> DataFrame:
    """`docs` less the rows whose id is in `rejected`. Rows with a null id stay.

    The ids are written first: the planner then knows their size and moves the texts only if it must.
    """
    ids = Scratch(docs.sparkSession, f"rejected-{stage}").save("ids", rejected.select(id).distinct())
    return docs.join(ids, id, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from the labels, predicts to be toxic."""
    scores = score_toxicity(docs, table(spark, tables, "labels"))
    return without(docs, scores.where("predicted = 1"), "toxic")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of texts that are equal without white space."""
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return without(docs, group_exact_duplicates(docs).where("not kept"), "copies")
    # Rows that share an id are told apart by a written number.
    docs = Scratch(spark, "numbered").save("docs", docs.withColumn("row_number", F.monotonically_increasing_id()))
    return without(docs, group_exact_duplicates(docs, row="row_number").where("not kept"), "copies", "row_number").drop("row_number")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, near_duplicate_groups(docs).where("doc_id <> component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, find_benchmark_items(docs, table(spark, tables, "benchmark")), "leaks")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn texts into piece identifiers, and check that they decode to the same text."""
    return encode_and_verify(docs, model_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in folder `sf_dir`; each stage's result is a written table."""
    docs, scratch, before = table(spark, sf_dir, "documents"), Scratch(spark, "corpus-pipeline"), None
    for name, stage in STAGES:
        docs = scratch.save(name.replace(" ", "-"), stage(spark, docs, sf_dir))
        if before:
            scratch.drop(before)
        before = name.replace(" ", "-")
    return docs
