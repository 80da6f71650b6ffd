"""Mixing sources to target weights by repeating documents.

Each source gets a target size in words. Its documents are repeated at one rate,
target / size: ``floor(rate)`` times, plus once more with probability equal to the
fraction. The coin is a hash of the document, so reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.words import quoted, word_count
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MIX_SHARE = 1.5  # size of the mix relative to the corpus
MOST_REPEATS = 2.0  # largest target relative to the source's size
COIN_SEED = 20_011


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = MIX_SHARE,
    most: float = MOST_REPEATS,
) -> DataFrame:
    """``source, source_size, target, rate`` for each source of ``sizes`` (``source, size``).

    Sources in code point order, the missing source last, weigh ``weights`` in turn and
    share ``share`` times all sizes. No target exceeds ``most`` times its source's size;
    the excess is shared among the others by weight.

    A source is held at its limit if limit / weight is at most the common level
    ``(total - limits held) / weights left``. In order of limit / weight that level
    rises while sources are held and falls afterwards, so it is the largest level met.
    One row per source enters the ordered windows. A source without words has rate 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everywhere = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    held = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everywhere))
    return (
        per_source.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - held) / F.sum("weight").over(onwards))
        .withColumn("target", target)
        .select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        )
    )


def coin(doc_id: Column, text: Column) -> Column:
    """A number in [0, 1) fixed by the document."""
    return F.pmod(F.xxhash64(F.lit(COIN_SEED), doc_id, text), F.lit(1 << 52)) / F.lit(float(1 << 52))


def copies(rate: Column, toss: Column) -> Column:
    return (F.floor(rate) + F.when(toss < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def document_shares(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, how many words the mix takes from it, repeats counted.

    Returns ``doc_id, source, size, source_size, target, rate, taken``. A missing text has
    size 0; documents without a source form a source of their own.
    """
    sizes = cut_lineage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), coin(F.col("doc_id"), F.col("text")).alias("toss")),
        "sizes",
    )
    targets = cut_lineage(source_targets(sizes), "targets").withColumnRenamed("source", "from_source")
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("from_source"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        (F.col("size") * copies(F.col("rate"), F.col("toss"))).alias("taken"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, columns unchanged.

    Sources without words, so also missing and empty texts alone, aren't taken. Repeated rows are
    each repeated alike. An empty table stays empty.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = cut_lineage(source_targets(sizes), "targets").select(F.col("source").alias("from_source"), "rate")
    packed = docs.select(
        F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("doc"), coin(F.col("doc_id"), F.col("text")).alias("toss")
    )
    return (
        packed.join(targets, F.col("doc.source").eqNullSafe(F.col("from_source")))
        .withColumn("copies", copies(F.col("rate"), F.col("toss")))
        .filter("copies > 0")
        .select("doc", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
        .select("doc.*")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes from each; see :func:`document_shares`."""
    return document_shares(read_table(spark, tables_dir, "documents"))
