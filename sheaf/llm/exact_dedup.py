"""Exact duplicates of documents, with frequent texts split off from the shuffle.

A text that fills a large part of the corpus would send all its copies to one task.
A Misra-Gries style summary (Spark's ``approx_top_k``) names the few digests that can
be that frequent. Their exact counts and winners are computed and broadcast (at most
:data:`MOST_FREQUENT` rows), and their losing copies are settled where they are read.
All other digests have few copies each and take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.words import ascii_lower, quoted
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

# The summary tracks TRACKED digests, so every digest with more than about
# 1 / MOST_FREQUENT of all rows is among the MOST_FREQUENT it returns.
MOST_FREQUENT = 1_000
TRACKED = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with A-Z lower-cased; a missing text is empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def frequent_winners(rows: DataFrame) -> DataFrame:
    """Exact ``copies`` and ``winner`` of every digest frequent enough to overload a task.

    ``rows`` has ``digest`` and a sortable ``rank``. The summary only proposes
    digests; counts and winners come from all rows. At most MOST_FREQUENT rows.
    """
    proposed = rows.select(F.expr(f"inline(approx_top_k(digest, {MOST_FREQUENT}, {TRACKED}))")).select(
        F.col("item").alias("digest")
    )
    return (
        rows.join(F.broadcast(proposed), "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("rank").alias("winner"))
        .filter("copies > 1")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The row with the largest
    ``doc_id`` stays; a null id ranks lowest, and of rows repeated with one id exactly one
    stays. An empty table gives no rows; other columns of ``docs`` are ignored.
    """
    rows = cut_lineage(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    ).select("doc_id", "digest", F.struct("doc_id", "row").alias("rank"))
    winners = cut_lineage(frequent_winners(rows), "frequent")
    settled = rows.join(F.broadcast(winners), "digest")
    same_text = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "*", F.count("*").over(same_text).alias("copies"), F.max("rank").over(same_text).alias("winner")
    )
    return settled.unionByName(others).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("rank") == F.col("winner")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all its columns unchanged.

    The largest ``doc_id`` stays, as in :func:`copy_groups`. Losing copies of frequent
    texts are dropped before the shuffle, which moves every other text once.
    """
    digest = text_digest(F.col("text"))
    rows = cut_lineage(docs.select(digest.alias("digest"), F.struct("doc_id").alias("rank")), "digests")
    winners = cut_lineage(frequent_winners(rows), "frequent")
    packed = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("doc"), digest.alias("digest"))
    candidates = (
        packed.join(F.broadcast(winners), "digest", "left")
        .filter(F.col("winner").isNull() | (F.struct("doc.doc_id") == F.col("winner")))
        .select("doc", "digest")
    )
    best_first = Window.partitionBy("digest").orderBy(F.col("doc.doc_id").desc_nulls_last())
    return candidates.withColumn("place", F.row_number().over(best_first)).filter("place = 1").select("doc.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document; see :func:`copy_groups`."""
    return copy_groups(read_table(spark, tables_dir, "documents"))
