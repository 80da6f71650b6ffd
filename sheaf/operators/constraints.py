"""Checking a stored users table against its constraints.

Ids must be unique, and nearly all are. Each task marks the ids it reads as bits, which are merged
for every stretch of BITS ids. A stretch with more rows than bits holds repeats, and only its rows are
grouped by id. As ids rise from load to load, a task covers few stretches and sends about one bit per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.json import is_json_document
from sheaf.session import use_document_json_rules

BITS = 32_768
SPARSEST = 64  # ids on average this far apart cost as much as bits as they do as numbers


def repeated_ids(ids: DataFrame) -> DataFrame:
    """``id, n_rows`` of every ``id`` that more than one row has."""
    span = ids.agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).first()
    if span.n and span.high - span.low <= SPARSEST * span.n:
        bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("id")))
        stretches = ids.groupBy(F.bitmap_bucket_number("id").alias("stretch")).agg(F.count("*").alias("n"), bits.alias("bits"))
        doubtful = stretches.filter("n > bits").select("stretch")
        ids = ids.withColumn("stretch", F.bitmap_bucket_number("id")).join(doubtful, "stretch", "left_semi")
    return ids.groupBy("id").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")


def constraint_faults(users: DataFrame) -> DataFrame:
    """``id, error, n_rows``: what is wrong with the rows of a users table, and on how many rows of an id.

    ``repeated_id`` counts all rows with the id. The others are ``missing_name``, ``missing_age``,
    ``invalid_address`` and ``invalid_additional_info``, for text that isn't exactly one JSON document.
    Sound ids give no row, an id can give several.
    """
    use_document_json_rules(users.sparkSession)

    def no_document(column: str) -> Column:
        return F.col(column).isNotNull() & ~is_json_document(F.col(column))

    faults = F.array_compact(
        F.array(
            F.when(F.col("name").isNull(), F.lit("missing_name")),
            F.when(F.col("age").isNull(), F.lit("missing_age")),
            F.when(no_document("address"), F.lit("invalid_address")),
            F.when(no_document("additional_info"), F.lit("invalid_additional_info")),
        )
    )
    of_rows = users.select("id", F.explode(faults).alias("error")).groupBy("id", "error").agg(F.count("*").alias("n_rows"))
    repeated = repeated_ids(users.select("id")).select("id", F.lit("repeated_id").alias("error"), "n_rows")
    return of_rows.unionByName(repeated)


# Reference SQL (DuckDB dialect) over a ``stored_users`` view.
CONSTRAINT_FAULTS_SQL = """
    SELECT id, error, count(*) AS n_rows FROM (
        SELECT id, unnest([CASE WHEN name IS NULL THEN 'missing_name' END,
                           CASE WHEN age IS NULL THEN 'missing_age' END,
                           CASE WHEN NOT json_valid(address) THEN 'invalid_address' END,
                           CASE WHEN NOT json_valid(additional_info) THEN 'invalid_additional_info' END]) AS error
        FROM stored_users) f
    WHERE error IS NOT NULL GROUP BY id, error
    UNION ALL
    SELECT id, 'repeated_id', count(*) FROM stored_users GROUP BY id HAVING count(*) > 1"""
