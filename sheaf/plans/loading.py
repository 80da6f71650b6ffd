"""Loading landed CSV files into the users table, as one distributed batch job.

A landed file is a ``csv_files`` row (``file_id``, ``arrived_at``, ``batch_size``)
with its physical lines in ``csv_lines`` (``file_id``, ``line_no``, ``text``). The
job reproduces loading the files one at a time in (arrived_at, file_id) order:

1. Lines become CSV records (:mod:`sheaf.sources.csv_text`); record 0 is the header.
2. Each header is checked (first three names fixed) and turned into a *header tree*:
   which columns survive nesting, under which path. This is per file, not per row.
3. Data records are read up to a file's first malformed one (quoting broken or a
   field count other than the header's), nested under their header and mapped to a
   users row, each with its first error (:mod:`sheaf.operators.mapping`).
4. Per file: the first bad record ``k`` decides what a load stores. A clean load
   stores everything; a failed one keeps the batches committed before ``k``,
   ``floor((k-1)/B)*B`` rows for batch size ``B``.
5. Ids continue after the table's highest id, in load order then record order: a
   running sum of stored rows over the files gives each file its offset.

Skew: one file may hold a large share of all lines. Nothing here groups a file's
records into one task: the line reader works in fixed-size chunks, per-file facts
are partial aggregates (at most one row per file and task leaves a task), and
per-file tables are repeated for each chunk of a file and joined to the records by
file and chunk (:func:`per_chunk`), so a large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import json as J
from sheaf.functions.text import effective_batch_size, unicode_trim
from sheaf.operators import mapping as M
from sheaf.operators.running import running_sums_before
from sheaf.session import cut_lineage
from sheaf.sources import csv_text
from sheaf.sources.users_table import UsersTable

# The header must start with these names, in this order (case-sensitive).
REQUIRED_HEADER = ["name.firstName", "name.lastName", "age"]

VALIDATED_COLUMNS = [
    "file_id",
    "chunk",
    "record_no",
    "line_no",
    "error",
    "name",
    "age",
    "address",
    "additional_info",
]


# What a file's header says about each of its records.
LAYOUT_COLUMNS = [
    "header_ok",
    "width",
    "first_pos",
    "last_pos",
    "age_pos",
    "bare_address_pos",
    "address_template",
    "residual_template",
]


def file_records(files: DataFrame, lines: DataFrame, chunk_lines: int = csv_text.DEFAULT_CHUNK_LINES) -> DataFrame:
    """All CSV records of the landed files, header included (``record_index`` 0).

    A line whose file is not listed is ignored.
    """
    return csv_text.records(lines, chunk_lines, files)


def record_chunks(records: DataFrame) -> DataFrame:
    """``file_id, chunk`` of every piece of a file that ``records`` lie in, as a small written table."""
    return cut_lineage(records.select("file_id", "chunk").distinct(), "chunks")


def per_chunk(per_file: DataFrame, records: DataFrame) -> DataFrame:
    """``per_file`` with one row for each chunk that a file's ``records`` lie in.

    Where several tables are joined to the same records, pass their :func:`record_chunks` instead.
    """
    return records.select("file_id", "chunk").distinct().join(per_file, "file_id")


def headers(records: DataFrame) -> DataFrame:
    """``file_id``, ``header``: each file's header names, trimmed.

    A header with broken quoting is null: it names no column, so it fails the header check
    and no record of its file can have the right number of fields.
    """
    return records.where(F.col("record_index") == 0).select(
        "file_id", F.transform(csv_text.split_fields(F.col("record")), lambda n: unicode_trim(n)).alias("header")
    )


def header_check(header: Column) -> Column:
    """Struct ``ok, position, expected, found`` for a header (array of trimmed names)."""
    h = F.coalesce(header, F.array().cast("array<string>"))
    bad = [F.coalesce(F.try_element_at(h, F.lit(i + 1)), F.lit("")) != name for i, name in enumerate(REQUIRED_HEADER)]
    position = F.lit(None).cast("int")
    for i in reversed(range(len(REQUIRED_HEADER))):
        position = F.when(bad[i], F.lit(i + 1)).otherwise(position)
    expected = F.try_element_at(F.array(*[F.lit(n) for n in REQUIRED_HEADER]), position)
    found = F.coalesce(F.try_element_at(h, position), F.lit(""))
    ok = position.isNull()
    return F.struct(
        ok.alias("ok"),
        position.alias("position"),
        F.when(~ok, expected).alias("expected"),
        F.when(~ok, found).alias("found"),
    )


def header_tree(header: Column) -> Column:
    """Array of ``position, name, path, kept`` for the columns of a header.

    A column is kept when no later column's path equals it, is a prefix of it or
    extends it: setting cells left to right, a later scalar replaces a subtree and
    a later subtree replaces a scalar. A column with an empty path is never kept.
    """
    cols = F.transform(
        header,
        lambda n, i: F.struct((i + 1).cast("int").alias("position"), n.alias("name"), J.path_segments(n).alias("path")),
    )

    def overlaps(a: Column, b: Column) -> Column:
        return J._is_prefix(a, b) | J._is_prefix(b, a)

    return F.transform(
        cols,
        lambda c: F.struct(
            c["position"].alias("position"),
            c["name"].alias("name"),
            c["path"].alias("path"),
            (
                (F.size(c["path"]) > 0)
                & ~F.exists(
                    cols,
                    lambda d: (d["position"] > c["position"]) & (F.size(d["path"]) > 0) & overlaps(d["path"], c["path"]),
                )
            ).alias("kept"),
        ),
    )


def _leaf_position(tree: Column, path: list[str]) -> Column:
    """Position of the kept column whose path is exactly ``path``, or null."""
    target = F.array(*[F.lit(p) for p in path])
    return F.try_element_at(F.filter(tree, lambda t: t["segs"] == target), F.lit(-1))["position"]


def file_plan(files: DataFrame, records: DataFrame) -> DataFrame:
    """One row per landed file: what is known before its data records are read.

    ``file_id, arrived_at, batch_size`` (effective), ``has_header``, ``header``,
    ``check`` (see :func:`header_check`), ``width`` (header length), and the
    layout of a record under this header: positions of the cells that give the
    first name, last name, age and a bare address (``first_pos``, ``last_pos``,
    ``age_pos``, ``bare_address_pos``, null when no kept column has that path),
    and JSON templates (:func:`sheaf.functions.json.leaves_to_template`) for the
    address subtree and for the remaining fields.
    """
    h = headers(records).withColumn("has_header", F.lit(True))
    tree = header_tree(F.col("header"))
    kept = F.transform(
        F.filter(tree, lambda t: t["kept"]),
        lambda t: F.struct(t["path"].alias("segs"), t["position"].alias("position")),
    )
    # Headers are small but take long to lay out; without a fixed number, Spark would put them into one task.
    tasks = 2 * files.sparkSession.sparkContext.defaultParallelism
    base = (
        files.select("file_id", "arrived_at", effective_batch_size(F.col("batch_size")).alias("batch_size"))
        .join(h, "file_id", "left")
        .repartition(tasks, "file_id")
        .select(
            "file_id",
            "arrived_at",
            "batch_size",
            F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
            "header",
            header_check(F.col("header")).alias("check"),
            F.size(F.col("header")).alias("width"),
            kept.alias("tree"),
        )
    )
    leaves = F.transform(
        F.col("tree"),
        lambda t: F.struct(t["segs"].alias("segs"), F.lit(None).cast("string").alias("value"), t["position"].alias("pos")),
    )
    return base.select(
        "*",
        F.col("check.ok").alias("header_ok"),
        _leaf_position(F.col("tree"), ["name", "firstName"]).alias("first_pos"),
        _leaf_position(F.col("tree"), ["name", "lastName"]).alias("last_pos"),
        _leaf_position(F.col("tree"), ["age"]).alias("age_pos"),
        _leaf_position(F.col("tree"), ["address"]).alias("bare_address_pos"),
        J.leaves_to_template(J.subtree(leaves, "address")).alias("address_template"),
        J.leaves_to_template(J.without_keys(leaves, M.PERSON_KEYS)).alias("residual_template"),
    )


def scanned_records(records: DataFrame, plan: DataFrame, chunks: DataFrame | None = None) -> DataFrame:
    """Data records up to and including each file's first malformed one.

    ``file_id, chunk, record_no, line_no, malformed, reason, fields`` (fields null when
    malformed) and the file's :data:`LAYOUT_COLUMNS`. ``reason`` is ``quote`` or
    ``field_count`` for malformed records. ``chunks`` are the :func:`record_chunks`, if known.
    """
    chunks = record_chunks(records) if chunks is None else chunks
    data = records.where(F.col("record_index") > 0)
    same_width = F.col("quote_ok") & F.col("n_fields").eqNullSafe(F.col("width"))
    # The first malformed records are found without reading any fields.
    widths = per_chunk(plan.select("file_id", "width"), chunks)
    first = (
        data.select("file_id", "chunk", "record_index", "quote_ok", "n_fields")
        .join(widths, ["file_id", "chunk"])
        .where(~same_width)
        .groupBy("file_id")
        .agg(F.min("record_index").alias("_last"))
    )
    layout = per_chunk(plan.select("file_id", *LAYOUT_COLUMNS).join(first, "file_id", "left"), chunks)
    reason = F.when(~F.col("quote_ok"), F.lit("quote")).when(~same_width, F.lit("field_count"))
    return (
        data.join(layout, ["file_id", "chunk"])
        .where(F.col("_last").isNull() | (F.col("record_index") <= F.col("_last")))
        .select(
            "file_id",
            "chunk",
            F.col("record_index").alias("record_no"),
            "line_no",
            reason.isNotNull().alias("malformed"),
            reason.alias("reason"),
            F.when(reason.isNull(), csv_text.split_fields(F.col("record"))).alias("fields"),
            *LAYOUT_COLUMNS,
        )
    )


def validated_records(scanned: DataFrame) -> DataFrame:
    """Scanned records of files whose header passes, nested and mapped, with their first error.

    Columns: :data:`VALIDATED_COLUMNS`. The file's layout says which cells give the
    name, age and a bare address after nesting, so a later bare ``name`` column
    empties the name and a later ``age.x`` column leaves no age text. Each record
    only fills its cells into the file's JSON templates.
    """
    rows = scanned.where("header_ok")
    fields = F.col("fields")

    def cell(pos: str) -> Column:
        return F.try_element_at(fields, F.col(pos))

    bare = cell("bare_address_pos")
    address = F.when(F.col("bare_address_pos").isNotNull(), F.when(bare != "", bare)).otherwise(
        J.fill_template(F.col("address_template"), fields)
    )
    return M.checked_rows(
        rows,
        ["file_id", "chunk", "record_no", "line_no"],
        M.full_name(cell("first_pos"), cell("last_pos")),
        cell("age_pos"),
        address,
        J.fill_template(F.col("residual_template"), fields),
        bare_address=F.when(F.col("bare_address_pos").isNotNull(), bare),
        earlier_error=F.when(F.col("malformed"), F.lit("malformed")),
    ).select(*VALIDATED_COLUMNS)


def load_outcomes(plan: DataFrame, validated: DataFrame) -> DataFrame:
    """One row per landed file: ``file_id, arrived_at, records, stored, first_bad, error``.

    ``records`` counts data records read, up to and including the first bad one;
    ``stored`` is what the load appends (see the module docstring).
    """
    per_file = validated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_read"),
        F.min_by(F.struct("record_no", "error"), F.when(F.col("error").isNotNull(), F.col("record_no"))).alias("_bad"),
    )
    p = plan.join(per_file, "file_id", "left")
    header_failed = F.col("has_header") & ~F.col("check.ok")
    k = F.col("_bad.record_no")
    clean_count = F.coalesce(F.col("_read"), F.lit(0)).cast("bigint")
    b = F.col("batch_size")
    return p.select(
        "file_id",
        "arrived_at",
        F.when(header_failed, F.lit(0).cast("bigint")).when(k.isNotNull(), k).otherwise(clean_count).alias("records"),
        F.when(header_failed, F.lit(0).cast("bigint"))
        .when(k.isNotNull(), F.floor((k - 1) / b) * b)
        .otherwise(clean_count)
        .cast("bigint")
        .alias("stored"),
        F.when(~header_failed, k).cast("bigint").alias("first_bad"),
        F.when(header_failed, F.lit("header")).otherwise(F.col("_bad.error")).alias("error"),
    )


def with_id_offsets(outcomes: DataFrame) -> DataFrame:
    """Add ``stored_before``: rows stored by all loads earlier in (arrived_at, file_id) order."""
    return running_sums_before(outcomes, ["arrived_at", "file_id"], ["stored"])


def stored_rows(
    validated: DataFrame, outcomes: DataFrame, first_id: int | Column, chunks: DataFrame | None = None
) -> DataFrame:
    """The rows the loads append, with ids from ``first_id`` on in load and record order.

    ``outcomes`` must carry ``stored_before`` (:func:`with_id_offsets`). Columns:
    ``file_id, record_no, line_no, id, name, age, address, additional_info``.
    """
    start = first_id if isinstance(first_id, Column) else F.lit(first_id)
    o = outcomes.where(F.col("stored") > 0).select("file_id", "stored", "stored_before")
    # Written, so that Spark knows how small it is and need not shuffle the rows for it.
    stored = cut_lineage(per_chunk(o, validated if chunks is None else chunks), "stored-chunks")
    return (
        validated.join(stored, ["file_id", "chunk"])
        .where(F.col("record_no") <= F.col("stored"))
        .select(
            "file_id",
            "record_no",
            "line_no",
            (start.cast("bigint") + F.col("stored_before") + F.col("record_no") - 1).alias("id"),
            "name",
            "age",
            "address",
            "additional_info",
        )
    )


def assess(
    files: DataFrame, lines: DataFrame, chunk_lines: int = csv_text.DEFAULT_CHUNK_LINES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read, check and map the files without storing anything: ``(validated, outcomes, chunks)``.

    ``validated`` holds :data:`VALIDATED_COLUMNS`; ``outcomes`` one row per file
    (see :func:`load_outcomes`) with ``stored_before``; ``chunks`` are the :func:`record_chunks`.
    Each is a written table.
    """
    records = file_records(files, lines, chunk_lines)
    plan = cut_lineage(file_plan(files, records))
    chunks = record_chunks(records)
    validated = cut_lineage(validated_records(scanned_records(records, plan, chunks)))
    outcomes = cut_lineage(load_outcomes(plan, validated))
    return validated, with_id_offsets(outcomes), chunks


def error_profile(outcomes: DataFrame) -> DataFrame:
    """Loads per outcome (``error``, null for clean loads) with the rows they read, stored and lost.

    ``rows_not_committed`` counts good records read before a load's first bad one
    that were not stored because their insert batch never committed.
    """
    lost = F.when(F.col("first_bad").isNotNull(), F.col("first_bad") - 1 - F.col("stored")).otherwise(F.lit(0))
    return outcomes.groupBy("error").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("records").cast("bigint").alias("records_read"),
        F.sum("stored").cast("bigint").alias("rows_stored"),
        F.sum(lost).cast("bigint").alias("rows_not_committed"),
    )


def load(
    files: DataFrame,
    lines: DataFrame,
    table: UsersTable,
    load_id: str,
    chunk_lines: int = csv_text.DEFAULT_CHUNK_LINES,
) -> tuple[DataFrame, DataFrame]:
    """Load ``files`` (``file_id, arrived_at, batch_size``) with their ``lines`` into ``table``.

    The rows are written as partition ``load_id`` of the table; loading the same id
    again replaces them, with the same ids. Each intermediate result is cut from its
    lineage once, in the shared checkpoint folder, so a lost executor costs one
    stage and every later step reads fixed inputs.

    Returns ``(outcomes, rows)``: one row per file (``file_id, arrived_at, records,
    stored, first_bad, error, stored_before``) and the stored rows (``file_id,
    record_no, line_no, id, name, age, address, additional_info``) read back.
    """
    validated, outcomes, chunks = assess(files, lines, chunk_lines)
    first_id = table.max_id(excluding_load=load_id) + 1
    rows = stored_rows(validated, outcomes, first_id, chunks)
    table.append(
        rows.withColumnsRenamed(
            {"file_id": "source_file_id", "record_no": "source_record_no", "line_no": "source_line_no"}
        ),
        load_id,
    )
    return outcomes, source_rows(table.load_rows(load_id))


def source_rows(rows: DataFrame) -> DataFrame:
    """Stored rows with their source columns under the load's names."""
    return rows.select(
        F.col("source_file_id").alias("file_id"),
        F.col("source_record_no").alias("record_no"),
        F.col("source_line_no").alias("line_no"),
        "id",
        "name",
        "age",
        "address",
        "additional_info",
    )
