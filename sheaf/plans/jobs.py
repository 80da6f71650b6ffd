"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

The folder holds ``csv_files``, ``csv_lines``, ``dotted_records``, ``user_store``
and ``listing_requests`` as Parquet datasets (:mod:`sheaf.sources.tables`).
``user_store`` is the users table as earlier loads left it; jobs that load data
put a new table in the shared checkpoint folder on top of it (read-only), so the
stored rows are never copied or changed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.text import effective_batch_size as _batch_size
from sheaf.operators import catalog, csv_export
from sheaf.operators import listing as L
from sheaf.operators import mapping as M
from sheaf.operators import report as R
from sheaf.operators.running import dense_positions
from sheaf.plans import loading as LD
from sheaf.plans import repeats, salvage
from sheaf.session import cut_lineage, use_document_json_rules, work_path
from sheaf.sources import csv_text, sinks
from sheaf.sources.tables import read_table
from sheaf.sources.users_table import USER_COLUMNS, UsersTable


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _records(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "dotted_records")


# ---------------------------------------------------------------- the stored table


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored people per age band, four rows in band order."""
    return R.age_distribution(_t(spark, tables_dir, "user_store").select("age"))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored people per age band, for bands that occur."""
    return R.group_count(_t(spark, tables_dir, "user_store").select("age"))


def total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored table, one row (0 when empty)."""
    return R.total_count(_t(spark, tables_dir, "user_store").select("id"))


def zero_fill_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four band labels with their counts, 0 for empty bands."""
    return R.zero_fill_join(R.group_count(_t(spark, tables_dir, "user_store").select("age")))


def total_cross_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band counts with the table's grand total on every row."""
    users = _t(spark, tables_dir, "user_store").select("age")
    return R.band_counts_with_total(users).select("age_group", "n", "total")


def bucketize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored person's age band."""
    return R.bucketize(_t(spark, tables_dir, "user_store"))


def table_scan(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("id", "age")) -> DataFrame:
    """The stored table with a chosen column list."""
    return UsersTable(spark, work_path(spark, "users"), earlier=_t(spark, tables_dir, "user_store")).create().scan(
        list(columns)
    )


def latest_rows(spark: SparkSession, tables_dir: str, limit_text: str | None = None) -> DataFrame:
    """The newest stored rows, newest first, under the clamped limit."""
    return L.latest_rows(_t(spark, tables_dir, "user_store"), limit_text)


def listing_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each logged listing request gets."""
    return L.listing_limits(_t(spark, tables_dir, "listing_requests"))


def listing_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged listing request answered with the newest stored rows."""
    return L.listing_replies(_t(spark, tables_dir, "listing_requests"), _t(spark, tables_dir, "user_store"))


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table exported as JSON records with nested objects, read back as rows."""
    folder = work_path(spark, "users-json")
    sinks.write_users_json(_t(spark, tables_dir, "user_store"), folder)
    return sinks.read_users_json(spark, folder)


def field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that stored people carry in their two JSON columns, and how they are filled."""
    return catalog.field_catalog(_t(spark, tables_dir, "user_store"))


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored table as CSV files with dotted headers; each row's record, null where none can hold it."""
    records = cut_lineage(csv_export.csv_records(_t(spark, tables_dir, "user_store")), "csv-records")
    csv_export.write_csv(records, work_path(spark, "users-csv"))
    return records


def report_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age report exported as JSON records in band order, read back with positions."""
    folder = work_path(spark, "report-json")
    sinks.write_report_json(R.age_distribution(_t(spark, tables_dir, "user_store").select("age")), folder)
    return sinks.read_report_json(spark, folder)


def table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table twice: empty, then over a table already holding the stored rows."""
    table = UsersTable(spark, work_path(spark, "users"))
    table.create()
    if table.scan().limit(1).count() != 0:
        raise RuntimeError("a newly created users table is not empty")
    table.append(_t(spark, tables_dir, "user_store"), "stored")
    table.create()
    return table.scan()


# ---------------------------------------------------------------- dotted records


def nest_dotted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's dotted cells as one nested JSON object."""
    return M.nest_dotted(_records(spark, tables_dir))


def full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's display name."""
    return M.full_names(_records(spark, tables_dir))


def lenient_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's age text read as a leading integer, with its status."""
    return M.lenient_ages(_records(spark, tables_dir))


def extract_subtree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's address subtree as JSON."""
    return M.extract_subtree(_records(spark, tables_dir))


def pack_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's other fields as JSON."""
    return M.pack_residual(_records(spark, tables_dir))


def map_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record mapped to a users row, or to its first error."""
    return M.map_dotted_records(_records(spark, tables_dir))


def check_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose joined name is empty."""
    return M.empty_names(_records(spark, tables_dir))


def check_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named records whose age text has no leading integer."""
    return M.ages_without_integer(_records(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named records with an age that the table's int column refuses."""
    return M.constraint_violations(_records(spark, tables_dir))


def valid_dotted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users rows of the dotted records that have no error, with their ``record_id``."""
    mapped = M.map_dotted_records(_records(spark, tables_dir))
    return mapped.where(F.col("error").isNull()).drop("error")


def _new_ids(keys: DataFrame, table: UsersTable) -> DataFrame:
    """``record_id, id``: ids after the table's highest id, in record_id order."""
    placed = dense_positions(keys, ["record_id"], "position")
    return placed.select("record_id", (F.lit(table.max_id()) + F.col("position")).cast("bigint").alias("id"))


def _numbered_dotted_rows(spark: SparkSession, tables_dir: str, table: UsersTable) -> DataFrame:
    """Valid dotted records with their new ids. Only the keys are ordered."""
    rows = cut_lineage(valid_dotted_rows(spark, tables_dir), "mapped")
    return rows.join(_new_ids(rows.select("record_id"), table), "record_id")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the valid dotted records get, continuing after the highest stored id."""
    table = UsersTable(spark, work_path(spark, "users"), earlier=_t(spark, tables_dir, "user_store")).create()
    keys = cut_lineage(valid_dotted_rows(spark, tables_dir).select("record_id"), "keys")
    return _new_ids(keys, table)


def load_dotted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid dotted records to the table and return the whole table."""
    table = UsersTable(spark, work_path(spark, "users"), earlier=_t(spark, tables_dir, "user_store")).create()
    rows = _numbered_dotted_rows(spark, tables_dir, table)
    table.append(rows.withColumn("source_record_no", F.col("record_id")), "dotted")
    old = table.earlier.withColumn("record_id", F.lit(None).cast("bigint"))
    new = table.load_rows("dotted").withColumn("record_id", F.col("source_record_no")).select(*USER_COLUMNS, "record_id")
    return old.unionByName(new).select("id", "record_id", "name", "age", "address", "additional_info")


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid dotted records twice, then count copies of each distinct row."""
    table = UsersTable(spark, work_path(spark, "users"), earlier=_t(spark, tables_dir, "user_store")).create()
    before = table.max_id()
    rows = cut_lineage(_numbered_dotted_rows(spark, tables_dir, table))
    table.append(rows, "first")
    shift = table.max_id(excluding_load="second") - before
    table.append(rows.withColumn("id", F.col("id") + F.lit(shift)), "second")
    keys = ["name", "age", "address", "additional_info"]
    return table.scan(keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def jdbc_append(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Write the valid dotted records to a database table in batches of 1000 and read them back."""
    rows = valid_dotted_rows(spark, tables_dir)
    out = sinks.jdbc_round_trip(spark, rows, work_path(spark, "jdbc"), url=url, batch_size=1000)
    return out.select("record_id", "name", "age", "address", "additional_info")


# ---------------------------------------------------------------- landed CSV files


@dataclass
class LandedFiles:
    """The intermediate results of reading the landed files, each cut from its lineage once."""

    files: DataFrame
    records: DataFrame
    plan: DataFrame


def read_landed(spark: SparkSession, tables_dir: str) -> LandedFiles:
    use_document_json_rules(spark)
    files = _t(spark, tables_dir, "csv_files")
    lines = _t(spark, tables_dir, "csv_lines")
    records = LD.file_records(files, lines)
    plan = cut_lineage(LD.file_plan(files, records))
    return LandedFiles(files, records, plan)


def read_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header record of every landed file that has one; no data records are parsed."""
    files = _t(spark, tables_dir, "csv_files")
    return cut_lineage(csv_text.first_records(_t(spark, tables_dir, "csv_lines"), files), "headers")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of every landed file, up to each file's first malformed one."""
    landed = read_landed(spark, tables_dir)
    return LD.scanned_records(landed.records, landed.plan).select(
        "file_id", "record_no", "line_no", "malformed", "fields"
    )


def check_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header checked against the required leading names."""
    h = LD.headers(read_headers(spark, tables_dir))
    return h.select("file_id", LD.header_check(F.col("header")).alias("check")).select("file_id", "check.*")


def check_record_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's first malformed data record and why."""
    landed = read_landed(spark, tables_dir)
    scanned = LD.scanned_records(landed.records, landed.plan)
    return scanned.where("malformed").select("file_id", "record_no", "line_no", "reason")


def header_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header column: its path and whether it survives nesting."""
    h = LD.headers(read_headers(spark, tables_dir)).where(F.col("header").isNotNull())
    return h.select("file_id", F.explode(LD.header_tree(F.col("header"))).alias("c")).select(
        "file_id", "c.position", "c.name", "c.path", "c.kept"
    )


def distinct_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct header with the number of files and lines that carry it."""
    per_file = _t(spark, tables_dir, "csv_lines").groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    h = LD.headers(read_headers(spark, tables_dir)).where(F.col("header").isNotNull())
    return (
        h.join(per_file, "file_id")
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"))
    )


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of files with a good header, with its first validation error."""
    landed = read_landed(spark, tables_dir)
    scanned = LD.scanned_records(landed.records, landed.plan)
    return LD.validated_records(scanned).select("file_id", "record_no", "line_no", "error")


def effective_batch_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insert batch size each load used."""
    files = _t(spark, tables_dir, "csv_files")
    return files.select("file_id", _batch_size(F.col("batch_size")).alias("batch_size"))


@dataclass
class LoadResult:
    """What loading the landed files produced: per-file outcomes, the new rows and the table."""

    outcomes: DataFrame
    rows: DataFrame
    table: UsersTable
    load_id: str


def load_files(
    spark: SparkSession,
    tables_dir: str,
    table: UsersTable | None = None,
    file_ids: list[int] | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Load the landed files (or only ``file_ids``) into ``table`` in arrival order.

    Without a table, a new one is made in the checkpoint folder on top of
    ``user_store``. The load is written as one partition ``load_id``; running it
    again with the same id replaces it.
    """
    load_id = load_id or f"landed-{uuid.uuid4().hex}"
    if table is None:
        table = UsersTable(spark, work_path(spark, "users"), earlier=_t(spark, tables_dir, "user_store")).create()
    use_document_json_rules(spark)
    files = _t(spark, tables_dir, "csv_files")
    lines = _t(spark, tables_dir, "csv_lines")
    if file_ids is not None:
        files = files.where(F.col("file_id").isin(*file_ids))
    outcomes, stored = LD.load(files, lines, table, load_id)
    return LoadResult(outcomes, stored, table, load_id)


def load_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: records read, rows stored, the first bad record and the error."""
    return load_files(spark, tables_dir).outcomes.select("file_id", "records", "stored", "first_bad", "error")


def loaded_user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows loading all landed files appends, with their ids."""
    return load_files(spark, tables_dir).rows


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored row that came from a landed file: the file, its path, the record and the line.

    Read back from the users table, which keeps each row's origin.
    """
    rows = LD.source_rows(load_files(spark, tables_dir).table.loaded_rows())
    rows = rows.withColumn("chunk", csv_text.chunk_of(F.col("record_no"), csv_text.DEFAULT_CHUNK_LINES))
    paths = LD.per_chunk(_t(spark, tables_dir, "csv_files").select("file_id", "path"), rows)
    return rows.join(paths, ["file_id", "chunk"]).select("id", "name", "file_id", "path", "record_no", "line_no")


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age report over the whole table after loading all landed files."""
    result = load_files(spark, tables_dir)
    return R.age_distribution(result.table.scan(["age"]))


def upload_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each successful load: rows inserted and the age report right after it."""
    result = load_files(spark, tables_dir)
    before = R.band_count_row(result.table.earlier.select("age"))
    per_load = R.band_count_rows(result.rows.select("file_id", "age"), "file_id")
    after = R.running_band_counts(result.outcomes, per_load, before)
    ok = after.where(F.col("error").isNull())
    return R.band_shares(ok).select(
        "file_id", F.col("stored").alias("inserted"), "age_group", "pct"
    )


def ingest_csv(spark: SparkSession, tables_dir: str, file_id: int = 1) -> DataFrame:
    """Load one landed file and return its count inserted, or its error."""
    files = _t(spark, tables_dir, "csv_files")
    if files.where(F.col("file_id") == file_id).limit(1).count() == 0:
        return spark.createDataFrame(
            [(file_id, None, 0, None, "file_not_found")],
            "file_id bigint, inserted bigint, stored bigint, first_bad bigint, error string",
        )
    result = load_files(spark, tables_dir, file_ids=[file_id])
    return result.outcomes.select(
        "file_id",
        F.when(F.col("error").isNull(), F.col("stored")).alias("inserted"),
        "stored",
        "first_bad",
        "error",
    )


def load_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads of the landed files grouped by outcome: files, records read, rows stored and rows lost."""
    use_document_json_rules(spark)
    _, outcomes, _ = LD.assess(_t(spark, tables_dir, "csv_files"), _t(spark, tables_dir, "csv_lines"))
    return LD.error_profile(outcomes)


def undo_repeat_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed files, then remove the rows that repeated loads of equal files stored again."""
    result = load_files(spark, tables_dir)
    files, lines = _t(spark, tables_dir, "csv_files"), _t(spark, tables_dir, "csv_lines")
    return repeats.undo_repeats(result.table, result.load_id, files, lines, result.outcomes)


def salvage_failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed files, then try every record that failed loads left out on its own.

    Good records are appended to the users table, bad ones to a quarantine table.
    """
    result = load_files(spark, tables_dir)
    files, lines = _t(spark, tables_dir, "csv_files"), _t(spark, tables_dir, "csv_lines")
    return salvage.salvage_records(result.table, files, lines, result.outcomes, work_path(spark, "quarantine"))
