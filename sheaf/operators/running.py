"""Running totals over one global order, without a single-task window.

A window with no ``partitionBy`` sorts every row in one task. Instead the rows are
range-partitioned on the order (Spark samples the keys for balanced ranges),
each range is tagged with its partition id and materialised, so the tag cannot
change on a retry. The per-range totals are at most one row per partition; their
running offsets are broadcast back, and each range computes its own running sum
with a window partitioned by the range tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import cut_lineage


RANGE_ROWS = 1_000_000  # rows that one task orders; the number of ranges follows the number of rows


def running_sums_before(
    df: DataFrame, order: list[str], values: list[str], range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Add ``<v>_before`` for each value column: its sum over all rows earlier in ``order``.

    ``order`` must be a total order (unique keys). Null values count as 0. The rows are
    counted first, so ``df`` is best a written table with few columns.
    """
    ranges = max(1, -(-df.count() // range_rows))
    tagged = cut_lineage(
        df.repartitionByRange(ranges, *[F.col(c) for c in order]).withColumn("_range", F.spark_partition_id())
    )
    totals = tagged.groupBy("_range").agg(*[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(v) for v in values])
    across = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(v).over(across), F.lit(0)).alias(f"_{v}_offset") for v in values]
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(offsets), "_range")
    for v in values:
        local = F.coalesce(F.sum(F.coalesce(F.col(v), F.lit(0))).over(within), F.lit(0))
        out = out.withColumn(f"{v}_before", (F.col(f"_{v}_offset") + local).cast("bigint"))
    return out.drop("_range", *[f"_{v}_offset" for v in values])


def dense_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (unique keys), with no gaps."""
    one = "_one"
    out = running_sums_before(df.withColumn(one, F.lit(1)), order, [one])
    return out.withColumn(name, (F.col(f"{one}_before") + 1).cast("bigint")).drop(one, f"{one}_before")

