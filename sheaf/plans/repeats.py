"""Finding and removing rows that were stored again because equal files were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.plans.loading import per_chunk
from sheaf.session import cut_lineage
from sheaf.sources.csv_text import DEFAULT_CHUNK_LINES, chunk_of, one_of_each_line
from sheaf.sources.users_table import UsersTable


def content_digests(files: DataFrame, lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``file_id, content``: equal for two of ``files`` exactly if their bytes are.

    Each line counts with its place in its file, so lines of a file merge in any order: a line's
    digest is hashed with its place, and a file's digest is made of the sums of four 32-bit parts of all
    these hashes, its lines and its size. Places are counted within pieces of ``chunk_lines`` line
    numbers, so no task orders a whole file; how many lines lie before a piece is counted first, from
    line numbers alone, so that digests are shuffled once. Line numbers may have gaps; lines may be
    listed twice.
    """
    keys = lines.select("file_id", chunk_of(F.col("line_no"), chunk_lines).alias("chunk"), "line_no")
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = keys.distinct().groupBy("file_id", "chunk").agg(F.count("*").alias("n")).join(files.select("file_id"), "file_id", "left_semi")
    chunks = cut_lineage(chunks.select("file_id", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "lines-before")
    digested = lines.select(
        "file_id", "line_no", chunk_of(F.col("line_no"), chunk_lines).alias("chunk"), F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("size"),
    )
    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    placed = one_of_each_line(digested.join(chunks, ["file_id", "chunk"])).withColumn("place", F.row_number().over(in_chunk))
    hashed = placed.select(
        "file_id", "size", F.sha2(F.concat_ws(":", F.col("before") + F.col("place"), F.hex("digest")), 256).alias("hash")
    )
    parts = [F.sum(F.conv(F.substring("hash", 1 + 8 * i, 8), 16, 10).cast("long")) for i in range(4)]
    sums = hashed.groupBy("file_id").agg(F.concat_ws(":", F.count("*"), F.sum("size"), *parts).alias("content"))
    return files.select("file_id").join(sums, "file_id", "left").select("file_id", F.coalesce("content", F.lit("empty")).alias("content"))


def known_records(outcomes: DataFrame, contents: DataFrame) -> DataFrame:
    """``content, file_id, arrived_at, stored, known`` of each load that stored rows, as a written table.

    ``outcomes`` has ``file_id, arrived_at, stored``. A load stores the first records of its file, so
    equal files differ only in how many: the first ``known`` ones were stored by earlier loads too.
    """
    loads = outcomes.select("file_id", "arrived_at", "stored").join(contents, "file_id").filter("stored > 0")
    earlier = Window.partitionBy("content").orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    return cut_lineage(loads.withColumn("known", F.coalesce(F.max("stored").over(earlier), F.lit(0))), "known-records")


def repeated_rows(loads: DataFrame, rows: DataFrame) -> DataFrame:
    """``file_id, record_no, kept_file_id``: stored ``rows`` that an earlier load of an equal file stored too.

    ``loads`` are the :func:`known_records`. Record k was stored first by the first load that stored k
    records or more. Those loads are the ones that store more than all before them; each covers the
    records from there on, and only these few ranges per content are joined to the rows.
    """
    firsts = loads.filter("stored > known").select(
        "content", F.col("file_id").alias("kept_file_id"), F.col("known").alias("after"), F.col("stored").alias("upto")
    )
    ranges = (
        loads.filter("known > 0")
        .join(firsts, "content")
        .filter("after < least(known, stored)")
        .select("file_id", "kept_file_id", "after", F.least("upto", "known", "stored").alias("upto"))
    )
    rows = rows.select("file_id", "record_no", chunk_of(F.col("record_no"), DEFAULT_CHUNK_LINES).alias("chunk"))
    found = rows.join(per_chunk(ranges, rows), ["file_id", "chunk"]).filter("record_no > after and record_no <= upto")
    return found.select("file_id", "record_no", "kept_file_id")


def undo_repeats(table: UsersTable, load_id: str, files: DataFrame, lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Remove from load ``load_id`` of ``table`` the rows that it stored again; see :func:`repeated_rows`.

    ``files`` are the files of that load, with their ``lines`` and ``outcomes``. All other rows stay,
    also equal people of unequal files. Returns the removed rows' keys. Undoing again removes nothing.
    """
    rows = table.load_rows(load_id).withColumn("chunk", chunk_of(F.col("source_record_no"), DEFAULT_CHUNK_LINES))
    keys = rows.select(F.col("source_file_id").alias("file_id"), F.col("source_record_no").alias("record_no"), "chunk")
    loads = known_records(outcomes, content_digests(files, lines))
    repeats = cut_lineage(repeated_rows(loads, keys), "repeats")
    # One number per file tells which rows go, so people need no shuffle while these are few.
    known = loads.filter("known > 0").groupBy("file_id").agg(F.max("known").alias("known"))
    known = cut_lineage(per_chunk(known, keys).withColumnRenamed("file_id", "source_file_id"), "known-chunks")
    kept = rows.join(known, ["source_file_id", "chunk"], "left").filter("known is null or source_record_no > known")
    table.append(cut_lineage(kept.drop("chunk", "known"), "kept"), load_id)
    return repeats
