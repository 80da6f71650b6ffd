"""Listings of the newest stored rows.

A listing is a top-N by id with N clamped to 1-500. Spark plans
``orderBy(desc).limit(n)`` as ``TakeOrderedAndProject``: each task keeps its own
top N and one merge picks the result, so no full sort or shuffle of the table.
Answering many requests at once takes the top 500 once (the largest N any request
can ask for, a fixed size bound) and joins that small result to the requests.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.text import listing_limit as _limit

HIGHEST_LIMIT = 500

# Python's \s covers the Unicode spaces; the byte order mark is added.
_LEADING_INT = re.compile("^[\\s\\ufeff]*([+-]?[0-9]+)")

USER_COLUMNS = ["id", "name", "age", "address", "additional_info"]


def listing_limits(requests: DataFrame) -> DataFrame:
    """``request_id``, ``limit``: rows each logged request gets, from its raw text."""
    return requests.select("request_id", _limit(F.col("limit_text")).alias("limit"))


def clamp_limit(limit_text: str | None) -> int:
    """Rows for one raw ``limit`` parameter, the same rule as :func:`listing_limits`."""
    m = _LEADING_INT.match(limit_text or "")
    value = float(m.group(1)) if m else 0.0
    if value == 0:
        value = 100.0
    return int(min(max(value, 1.0), float(HIGHEST_LIMIT)))


def latest_rows(users: DataFrame, limit_text: str | None = None) -> DataFrame:
    """The newest rows by id, newest first, with ``rank`` 1 for the highest id."""
    n = clamp_limit(limit_text)
    top = users.select(*USER_COLUMNS).orderBy(F.col("id").desc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("id").desc())).cast("int"))
    return ranked.select("rank", *USER_COLUMNS)


def listing_replies(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every request's listing: ``request_id``, ``rank``, and the five user columns."""
    top = latest_rows(users, str(HIGHEST_LIMIT))
    limits = listing_limits(requests)
    return (
        limits.join(F.broadcast(top), F.col("rank") <= F.col("limit"), "inner")
        .select("request_id", "rank", *USER_COLUMNS)
    )


# Reference SQL (DuckDB dialect) over ``user_store`` and ``listing_requests``
# views, used to test listings. The white-space class matches the loader's
# (tab, line breaks, Unicode space separators, U+2028, U+2029, U+FEFF).
_WS_SQL = r"[\s\x{0B}\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

LISTING_LIMIT_SQL = rf"""
    SELECT request_id,
           CAST(CASE WHEN v IS NULL OR v = 0 THEN 100 WHEN v < 1 THEN 1 WHEN v > 500 THEN 500
                     ELSE v END AS INTEGER) AS "limit"
    FROM (SELECT request_id,
                 TRY_CAST(nullif(regexp_extract(limit_text, '^{_WS_SQL}*([+-]?[0-9]+)', 1), '') AS DOUBLE) AS v
          FROM listing_requests) r"""

LATEST_ROWS_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank,
           id, name, age, address, additional_info
    FROM user_store
    ORDER BY id DESC
    LIMIT 100"""

LISTING_REPLIES_SQL = f"""
    WITH limits AS ({LISTING_LIMIT_SQL}),
    ranked AS (SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, *
               FROM user_store)
    SELECT l.request_id, r.rank, r.id, r.name, r.age, r.address, r.additional_info
    FROM limits l JOIN ranked r ON r.rank <= l."limit\""""
