"""Trying the records that failed loads left out, each on its own.

A load stops at a file's first bad record. Here reading goes on to the end of the file: after a
malformed record it starts afresh on the line after that record's first line, because a stray quote
would otherwise swallow everything behind it.

Which lines start a record then depends on all records before them, but only well-formed records of
several lines ever skip a line. So every line is first read as if a record started there. Where such
a record would end follows from the next line that closes a quote; its cells are counted from running
sums of the commas outside quotes. Both are computed in pieces of a file, as :mod:`sheaf.sources.csv_text`
does. Only records that overlap others have to be taken in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.operators.running import dense_positions
from sheaf.plans import loading as LD
from sheaf.session import cut_lineage
from sheaf.sources import csv_text as C
from sheaf.sources.users_table import UsersTable

ROW_COLUMNS = ["name", "age", "address", "additional_info"]


def commas(text: Column) -> Column:
    """Commas outside quoted cells; every quote in ``text`` is closed."""
    bare = F.regexp_replace(text, r'"(?:[^"]++|"")*+"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit("")))


def left_out_lines(lines: DataFrame, starts: DataFrame, chunk_lines: int) -> DataFrame:
    """``lines`` of the files of ``starts`` (``file_id, start, width``) from line ``start`` on, with their ``chunk``."""
    kept = lines.select("file_id", "line_no", "text", C.chunk_of(F.col("line_no"), chunk_lines).alias("chunk"))
    # Written, so that Spark knows how small it is and need not shuffle the lines of all other files.
    starts = cut_lineage(LD.per_chunk(starts, kept), "start-chunks")
    return (
        kept.join(starts, ["file_id", "chunk"])
        .filter("line_no >= start")
        .dropDuplicates(["file_id", "chunk", "line_no"])
        .drop("start")
    )


def fresh_records(lines: DataFrame) -> DataFrame:
    """Each line read as if a record started there: ``end`` is its last line, null if it is malformed.

    ``lines`` has ``file_id, chunk, line_no, text, width``. ``place`` counts lines within a chunk.
    """
    text = F.col("text")
    odd = C._quotes(text) % 2 == 1
    opened, closed = F.concat(F.lit('"'), text), F.concat(text, F.lit('"'))
    # Inside an open quote a line may end the record, leave it open, or break it.
    ends = odd & text.rlike(C.LINE_CLOSES)
    stays = ~odd & (~C.has_quote(text) | text.rlike(C.LINE_STAYS_OPEN))
    inside = F.when(ends, commas(opened)).when(stays & C.has_quote(text), commas(F.concat(opened, F.lit('"')))).otherwise(0)
    marked = lines.select(
        "*",
        F.when(~stays, F.struct("line_no", ends.alias("ends"))).alias("stop"),
        inside.alias("inside"),
        F.when(~odd & C.is_whole(text), commas(text) + 1).alias("cells"),
        F.when(odd & text.rlike(C.LINE_OPENS), commas(closed) + 1).alias("open_cells"),
    )
    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = in_chunk.rowsBetween(1, Window.unboundedFollowing)
    marked = cut_lineage(
        marked.withColumn("sum", F.sum("inside").over(upto)).withColumn("next", F.first("stop", ignorenulls=True).over(after)),
        "fresh-lines",
    )
    # What lies beyond a chunk: the next stop in a later one, and the sums of those before.
    chunks = marked.groupBy("file_id", "chunk").agg(F.sum("inside").alias("total"), F.min("stop").alias("first_stop"))
    of_file = Window.partitionBy("file_id").orderBy("chunk")
    chunks = chunks.select(
        "file_id",
        "chunk",
        F.coalesce(F.sum("total").over(of_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.first("first_stop", ignorenulls=True).over(of_file.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    placed = marked.join(chunks, ["file_id", "chunk"]).select(
        "file_id", "chunk", "line_no", "text", "width", "cells", "open_cells",
        (F.col("before") + F.col("sum")).alias("sum"), F.coalesce("next", "later").alias("next"),
    )
    # A record of several lines: its last line's running sum tells how many cells it has.
    openers = placed.filter("open_cells is not null and next.ends").select(
        "file_id", "line_no", F.col("next.line_no").alias("end"), (F.col("width") - F.col("open_cells") + F.col("sum")).alias("wanted")
    )
    ends = placed.select("file_id", F.col("line_no").alias("end"), F.col("sum").alias("end_sum"))
    long = openers.join(ends, ["file_id", "end"]).filter("end_sum = wanted").select("file_id", "line_no", F.col("end").alias("long_end"))
    whole = F.when(F.col("cells") == F.col("width"), F.col("line_no"))
    return placed.join(long, ["file_id", "line_no"], "left").select(
        "file_id", "chunk", "line_no", "text", F.coalesce(whole, "long_end").alias("end")
    )


def taken_in_turn(long: DataFrame) -> DataFrame:
    """Of records ``file_id, line_no, end`` over several lines, those that a reader meets.

    A record that starts inside a taken one is skipped. Only records that overlap are in question;
    each chain of overlapping ones is walked on its own.
    """
    order = Window.partitionBy("file_id").orderBy("line_no")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    chained = long.withColumn("new", F.coalesce(F.col("line_no") > reach, F.lit(True)).cast("int"))
    chained = chained.withColumn("chain", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    pairs = chained.groupBy("file_id", "chain").agg(F.array_sort(F.collect_list(F.struct("line_no", "end"))).alias("found"))
    kind = "array<struct<line_no: bigint, end: bigint>>"
    met = F.aggregate(
        "found",
        F.array().cast(kind),
        lambda taken, one: F.when(
            one["line_no"] > F.coalesce(F.try_element_at(taken, F.lit(-1))["end"], F.lit(-1)), F.array_append(taken, one)
        ).otherwise(taken),
    )
    return pairs.select("file_id", F.inline(met))


def single_records(lines: DataFrame, starts: DataFrame, chunk_lines: int = C.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every record from each file's ``start`` line on, read afresh after each malformed one.

    ``starts`` has ``file_id, start, width``. Returns ``file_id, line_no, fields``, fields null when
    malformed. Empty lines outside records are skipped.
    """
    fresh = cut_lineage(fresh_records(left_out_lines(lines, starts, chunk_lines)), "fresh")
    taken = cut_lineage(taken_in_turn(fresh.filter("end > line_no").select("file_id", "line_no", "end")), "long-records")
    inside = taken.select("file_id", F.col("line_no").alias("first"), F.explode(F.sequence("line_no", "end")).alias("line_no"))
    placed = fresh.join(inside, ["file_id", "line_no"], "left")
    long = placed.filter("first is not null").groupBy("file_id", "first").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "text")))["text"], "\n").alias("record")
    )
    short = placed.filter("first is null and text != ''")
    return short.select("file_id", "line_no", F.when(F.col("end").isNotNull(), C.split_fields(F.col("text"))).alias("fields")).unionByName(
        long.select("file_id", F.col("first").alias("line_no"), C.split_fields(F.col("record")).alias("fields"))
    )


def salvage_records(
    table: UsersTable, files: DataFrame, lines: DataFrame, outcomes: DataFrame, quarantine: str, chunk_lines: int = C.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Try what the failed loads of ``files`` left out; ``outcomes`` are those of :func:`sheaf.plans.loading.load`.

    Good records are appended to ``table`` in file and line order, bad ones are written to the folder
    ``quarantine``. Returns one row per record tried: ``file_id, line_no, error`` and the users row's
    columns, null for bad ones. Files refused for their header aren't tried.
    """
    failed = outcomes.filter("first_bad is not null").select("file_id", "stored")
    chosen = files.join(failed.select("file_id"), "file_id", "left_semi")
    records = LD.file_records(chosen, lines, chunk_lines)
    plan = cut_lineage(LD.file_plan(chosen, records), "plan")
    next_record = F.col("record_index") == F.col("stored") + 1
    first = records.select("file_id", "chunk", "record_index", "line_no").join(LD.per_chunk(failed, records), ["file_id", "chunk"])
    starts = first.filter(next_record).select("file_id", F.col("line_no").alias("start")).join(plan.select("file_id", "width"), "file_id")
    found = single_records(lines, cut_lineage(starts, "starts"), chunk_lines).withColumn("chunk", C.chunk_of(F.col("line_no"), chunk_lines))
    layout = LD.per_chunk(plan.select("file_id", *LD.LAYOUT_COLUMNS), found)
    scanned = found.join(layout, ["file_id", "chunk"]).withColumn("malformed", F.col("fields").isNull())
    tried = LD.validated_records(scanned.withColumn("record_no", F.lit(None).cast("long")))
    tried = cut_lineage(
        tried.select("file_id", "line_no", "error", *(F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ROW_COLUMNS)), "tried"
    )
    good = tried.filter("error is null")
    ids = dense_positions(good.select("file_id", "line_no"), ["file_id", "line_no"])
    rows = good.join(ids, ["file_id", "line_no"]).withColumn("id", F.lit(table.max_id(excluding_load="salvaged")) + F.col("position"))
    table.append(rows.withColumnsRenamed({"file_id": "source_file_id", "line_no": "source_line_no"}), "salvaged")
    tried.filter("error is not null").select("file_id", "line_no", "error").write.mode("errorifexists").parquet(quarantine)
    return tried
