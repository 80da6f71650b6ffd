"""How much text a Python worker gets at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound the batches that Python workers of this session get by their size, not only by rows.

    Texts differ in length by orders of magnitude, and workers keep the memory that their largest
    batch took.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
