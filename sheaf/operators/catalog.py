"""A catalog of the fields that people carry in JSON columns of any depth.

Objects are opened one level at a time until only leaves are left, so the number of passes
is the depth of the deepest object. Equal values are counted before fields are profiled,
which keeps a field that everybody fills from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import cut_lineage, use_document_json_rules

SOURCES = ["address", "additional_info"]


def json_leaves(documents: DataFrame) -> DataFrame:
    """``source, path, text`` of every leaf in ``documents`` (``source``, ``json`` text).

    A leaf is any value that isn't an object. ``path`` lists the keys from the top; ``text``
    is null for leaves that aren't strings. Missing documents and empty objects have none.
    """
    spark = documents.sparkSession
    use_document_json_rules(spark)
    level = documents.where(F.col("json").isNotNull()).select(
        "source", F.array().cast("array<string>").alias("path"), F.parse_json("json").alias("node")
    )
    leaves = None
    while True:
        members = level.lateralJoin(spark.tvf.variant_explode(F.col("node").outer())).select(
            "source",
            F.concat("path", F.array("key")).alias("path"),
            F.col("value").alias("node"),
            F.schema_of_variant("value").alias("kind"),
        )
        members = cut_lineage(members, "json-level")
        is_object = F.col("kind").startswith("OBJECT")
        text = F.when(F.col("kind") == "STRING", F.try_variant_get("node", "$", "string"))
        found = members.where(~is_object).select("source", "path", text.alias("text"))
        leaves = found if leaves is None else leaves.unionByName(found)
        level = members.where(is_object).select("source", "path", "node")
        if level.isEmpty():
            return leaves


def field_catalog(users: DataFrame) -> DataFrame:
    """One row per JSON column and field of ``users``: how often filled, how varied, the top value.

    ``source, path, people`` (rows with the field), ``empty`` (rows where it is ''),
    ``distinct_values`` (different non-empty strings), ``top_value`` (the string most rows
    have, the first in byte order on a tie) and ``top_people`` (its rows).
    """
    documents = users.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("json")) for s in SOURCES]))
    )
    values = json_leaves(documents).groupBy("source", "path", "text").agg(F.count("*").alias("n"))
    filled = F.col("text") != ""
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("rank"), "text")))
    return (
        values.groupBy("source", "path")
        .agg(
            F.sum("n").alias("people"),
            F.coalesce(F.sum(F.when(F.col("text") == "", F.col("n"))), F.lit(0)).alias("empty"),
            F.count_if(filled).alias("distinct_values"),
            top.alias("top"),
        )
        .select(
            "source",
            "path",
            "people",
            "empty",
            "distinct_values",
            F.col("top.text").alias("top_value"),
            F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_people"),
        )
    )
