"""A filter of bounded size that lets a scan skip most rows a later join would drop.

The ids to keep set bits in a fixed number of long words, 1 MB in all. A row whose bit is
unset has no partner and needs no shuffle; a set bit may be chance, so the join itself
still decides. With very many ids more bits are set and the filter saves less, but results
stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGS = 1 << 17


def _place(id_: Column) -> tuple[Column, Column]:
    h = F.xxhash64(id_)
    return F.pmod(h, F.lit(LONGS)).cast("int"), F.pmod(F.shiftright(h, 40), F.lit(64)).cast("int")


def filter_bits(ids: DataFrame, column: str) -> DataFrame:
    """One row: an array of LONGS longs with the bits of all ids set."""
    at, bit = _place(F.col(column))
    words = ids.select(at.alias("at"), bit.alias("bit")).select("at", F.expr("shiftleft(1L, bit)").alias("word"))
    every = ids.sparkSession.range(LONGS).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("word"))
    held = words.unionByName(every).groupBy("at").agg(F.bit_or("word").alias("word"))
    return held.agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("places")).select("places.word")


def maybe_among(id_: Column, ids: DataFrame, column: str) -> Column:
    """False if ``id_`` certainly isn't among the values of ``column`` in ``ids``. A null never is."""
    at, bit = _place(id_)
    return id_.isNotNull() & (F.getbit(F.element_at(filter_bits(ids, column).scalar(), at + 1), bit) == 1)
