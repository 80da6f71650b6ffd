"""Filtering page captures by dated URL lists, as the lists stood when a page was fetched.

List entries are dated: an entry for a domain holds until the next entry for the same
domain. They become validity intervals, and every capture is joined to the intervals that
contain its fetch time, for its host and each parent domain. The most specific domain
with an active entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import cut_lineage

BLOCK, ALLOW = "block", "allow"
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or a closing dot; null if it has none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), r"\.+$", "")
    return F.when(host != "", host)


def parent_domains(host: Column) -> Column:
    """The host and all its parent domains, longest first."""
    labels = F.split(host, r"\.")
    starts = F.sequence(F.lit(1), F.size(labels))
    return F.transform(starts, lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, action, valid_from, valid_to`` from dated entries (``domain, action, listed_at``).

    ``valid_to`` is exclusive, null while the entry still holds. Entries that repeat the
    action in force are merged; of entries with one date, blocking wins. Entries without a
    domain, date or action are ignored.
    """
    in_order = Window.partitionBy("domain").orderBy("listed_at")
    dated = (
        entries.select(F.lower("domain").alias("domain"), "action", "listed_at")
        .dropna()
        .groupBy("domain", "listed_at")
        .agg(F.max("action").alias("action"))
    )
    changes = dated.withColumn("before", F.lag("action").over(in_order)).filter(~F.col("action").eqNullSafe(F.col("before")))
    return changes.select(
        "domain", "action", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(in_order).alias("valid_to")
    )


def month(time: Column) -> Column:
    return (F.year(time) * 12 + F.month(time)).cast("int")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """For every row of ``captures`` (``capture_id, url, fetched_at``), the verdict at fetch time.

    Returns ``capture_id, url, fetched_at, host, matched_domain, action, kept``. Captures
    without an active entry, host or fetch time match nothing and are kept. Repeated rows
    are judged alike. Extra columns are ignored.

    Intervals are spread over the months they cover and joined on (domain, month), so one
    busy domain is split by time and a capture meets only the changes of its own month.
    """
    seen = cut_lineage(
        captures.select(
            F.monotonically_increasing_id().alias("row"), "capture_id", "url", "fetched_at", url_host(F.col("url")).alias("host")
        ),
        "captures",
    )
    span = seen.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("latest"))
    covered = (
        validity_intervals(entries)
        .crossJoin(F.broadcast(span))  # one row
        .filter((F.col("valid_from") <= F.col("latest")) & (F.coalesce("valid_to", F.col("latest")) >= F.col("first")))
        .withColumn("until", F.least(F.coalesce("valid_to", "latest"), "latest"))
        .withColumn(
            "month", F.explode(F.sequence(month(F.greatest("valid_from", "first")), month(F.col("until"))))
        )
        .select("domain", "month", "action", "valid_from", "valid_to")
    )
    covered = cut_lineage(covered, "intervals")
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    matches = (
        seen.select("row", "fetched_at", month(F.col("fetched_at")).alias("month"), F.explode(parent_domains(F.col("host"))).alias("domain"))
        .join(covered, ["domain", "month"])
        .filter(active)
        .groupBy("row")
        .agg(F.max_by(F.struct("domain", "action"), F.length("domain")).alias("match"))
    )
    return seen.join(matches, "row", "left").select(
        "capture_id",
        "url",
        "fetched_at",
        "host",
        F.col("match.domain").alias("matched_domain"),
        F.col("match.action").alias("action"),
        (~F.col("match.action").eqNullSafe(F.lit(BLOCK))).alias("kept"),
    )
