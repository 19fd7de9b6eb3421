"""Equal-width histograms with a fixed number of bins, per group.

Range statistics are one aggregate per group; the bin of each value is a
column expression; the counts are a second aggregate (partial aggregation
makes it map-side). Empty bins are filled from a `sequence` per group, so the
output always has exactly `bins` rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspark.functions.columns import clamp_bin


def histogram(df: DataFrame, value: str, bins: int, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Columns: *by, bin int, lo double, hi double, n bigint.

    Values are binned from the group minimum m to maximum M: bin
    floor(bins (v - m) / (M - m)); M falls in the last bin; if M = m all
    values are in bin 0. NULL values are ignored; a group without values has no rows.
    """
    keys = list(by) or ["_all"]
    vals = df.select(*[F.col(k) for k in by], F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if not by:
        vals = vals.withColumn("_all", F.lit(0))
    ranges = vals.groupBy(*keys).agg(F.min("_v").alias("_vmin"), F.max("_v").alias("_vmax"))
    # Without groups there is one range, which goes to the values.
    binned = vals.join(ranges if by else F.broadcast(ranges), keys).select(
        *keys, clamp_bin(F.col("_v"), F.col("_vmin"), F.col("_vmax"), bins).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    span = F.col("_vmax") - F.col("_vmin")
    grid = ranges.select(*keys, "_vmin", "_vmax", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo = F.col("_vmin") + F.col("bin") * span / F.lit(bins)
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *by,
            F.col("bin").cast("int").alias("bin"),
            lo.alias("lo"),
            (lo + span / F.lit(bins)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )
