"""Exact duplicates by content-defined chunk recipes, in DataFrame operations only.

A text without its white space is cut into chunks at places that its own content
defines (a sentence end after at least 256 characters). Each distinct chunk gets one
identifier, verified by its SHA-256 digest, and a text becomes the ordered list of
its chunk identifiers. Texts are equal when their lists are, so after the first pass
only short lists move, however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.scratch import Scratch
from pharmaspark.sources.tables import table

WHITE_SPACE = " \t\n\x0b\f\r"
CHUNK = r"(?s).{256,4095}?[.!?|]|.{1,4096}"


def group_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """Group texts that are identical without white space, and choose the row of each group to keep.

    The row with the most characters stays; on a tie, the smallest id. Returns one
    row per input row: the id, keep_id, group_size, kept and text_sha256 (of the text
    without white space). A null text counts as empty. Other columns are ignored. Ids
    may repeat: one row of a group stays, even if all share an id. A row with a null id is
    a group of its own and stays. `row` may name a column of unique whole numbers,
    which is returned too and tells rows with the same id apart.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    raw = F.coalesce(F.col(text).cast("string"), F.lit(""))
    solid = F.translate(raw, WHITE_SPACE, "")
    texts = scratch.save("texts", docs.select(
        F.col(id).alias("id"), (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.length(raw).alias("n_chars"), solid.alias("solid"),
    ).select(
        "id", "row", "n_chars", F.sha2("solid", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("solid", F.lit(CHUNK), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256))).alias("chunks"),
    ))
    uses = texts.select("row", F.posexplode("chunks").alias("place", "digest"))
    chunks = scratch.save("chunks", uses.groupBy("digest").agg(F.min(F.struct("row", "place")).alias("first")))
    recipes = (
        uses.join(chunks, "digest").groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("place", "first"))).alias("uses"))
        .select("row", F.col("uses.first").alias("recipe"))
    )
    rows = scratch.save("rows", texts.drop("chunks").join(recipes, "row", "left").select(
        "id", "row", "n_chars", "text_sha256",
        F.when(F.col("id").isNotNull(), F.coalesce("recipe", F.array())).alias("recipe")))
    scratch.drop("texts", "chunks")
    groups = scratch.save("groups", rows.where("recipe is not null").groupBy("recipe").agg(
        F.min(F.struct(-F.col("n_chars"), F.col("id"), F.col("row"))).alias("best"), F.count("*").alias("group_size"),
    ).where("group_size > 1").select("recipe", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size"))
    return rows.join(groups, "recipe", "left").select(
        F.col("id").alias(id), F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_row", "row") == F.col("row")).alias("kept"), "text_sha256", *([F.col("row").alias(row)] if row else []))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the row that stays for its group of equal texts."""
    return group_exact_duplicates(table(spark, tables, "documents"))
