"""Global row numbers and exact quantiles without a single-task window.

An ordering window with no partition key sends every row to one task. Here
the rows are range-partitioned on the sort key, sorted within each partition,
numbered locally, and shifted by the number of rows in all earlier partitions
(a per-partition count, one row per partition). The numbered table is
checkpointed so that a recomputation cannot renumber it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pharmaspark.session import reliable_checkpoint


def global_row_number(df: DataFrame, order: list[tuple[Column, bool]], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Adds `name`: the 1-based position of each row in `order`, pairs of (key, descending).

    Ascending keys put NULL last, descending keys put NULL last too; the keys
    must order the rows totally for the numbering to be unique.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    keyed = df.select("*", *[c.alias(f"_rn_k{i}") for i, (c, _) in enumerate(order)])
    keys = [f"_rn_k{i}" for i in range(len(order))]
    sort_cols = [F.col(k).desc_nulls_last() if desc else F.col(k).asc_nulls_last()
                 for k, (_, desc) in zip(keys, order)]
    local = (
        keyed.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
        .withColumn("_rn_p", F.spark_partition_id()).withColumn("_rn_id", F.monotonically_increasing_id())
    )
    local = reliable_checkpoint(local)
    sizes = local.groupBy("_rn_p").agg(F.min("_rn_id").alias("_rn_first"), F.count(F.lit(1)).alias("_rn_n"))
    # One row per partition: the running total is a window over that small table.
    before = F.sum("_rn_n").over(Window.orderBy("_rn_p").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_rn_off", F.coalesce(before, F.lit(0)))
    return local.join(F.broadcast(offsets), "_rn_p").withColumn(
        name, (F.col("_rn_off") + F.col("_rn_id") - F.col("_rn_first") + 1).cast("bigint")
    ).drop("_rn_p", "_rn_id", "_rn_first", "_rn_n", "_rn_off", *keys)


def exact_quantiles(df: DataFrame, group: str, columns: list[str], probabilities: list[float]) -> DataFrame:
    """(group, column, probability, value): exact quantiles, interpolated between neighbouring values.

    Equal values are counted first. The counts are sorted over all partitions, so a large group
    spreads over many tasks, and each partition only needs the number of its group's
    values in earlier ones. NULL values and groups are ignored; a group without values has no row.
    """
    long = df.select(F.col(group).alias("_g"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_e")).select("_g", "_e.*")
    counts = long.where(F.col("value").isNotNull() & F.col("_g").isNotNull()).groupBy("_g", "column", "value").agg(F.count("*").alias("_n"))
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Written down, because another run could cut the ranges elsewhere.
    dealt = reliable_checkpoint(counts.repartitionByRange(parts, "_g", "column", "value").withColumn("_p", F.spark_partition_id()))
    sizes = dealt.groupBy("_g", "column", "_p").agg(F.sum("_n").alias("_size"))
    of_group = Window.partitionBy("_g", "column")
    before = F.sum("_size").over(of_group.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_g", "column", "_p", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_size").over(of_group).alias("_all"))
    upto = F.sum("_n").over(Window.partitionBy("_g", "column", "_p").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("_upto", upto).join(sizes, ["_g", "column", "_p"]).withColumn("_end", F.col("_before") + F.col("_upto"))
    wanted = placed.withColumn("probability", F.explode(F.lit(probabilities))).withColumn("_at", (F.col("_all") - 1) * F.col("probability"))
    holds = lambda rank: (rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end"))
    low, high = F.floor("_at"), F.ceil("_at")
    pair = wanted.where(holds(low) | holds(high)).groupBy("_g", "column", "probability", "_at").agg(
        F.min("value").alias("_low"), F.max("value").alias("_high"))
    share = F.col("_at") - F.floor("_at")
    return pair.select(F.col("_g").alias(group), "column", "probability", ((1 - share) * F.col("_low") + share * F.col("_high")).alias("value"))
