"""Preparing a training corpus: from raw documents to packed sequences in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last
return rows with the columns of ``docs``; each works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.llm.exact_dedup import drop_copies
from sheaf.llm.mixing import mix_documents
from sheaf.llm.near_dedup import drop_near_duplicates
from sheaf.llm.packing import pack, token_pieces, tokenizer_file
from sheaf.llm.quality_model import keep_good
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents as token ids, with their place in the training sequences."""
    return pack(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_duplicates),
    ("near dedup", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of each but the last is a written table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
