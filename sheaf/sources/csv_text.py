"""CSV records from numbered text lines, for files of any size and any header.

Input: one row per physical line, ``file_id, line_no, text`` (line end removed).
Output: one row per record (header included), ``file_id, record_index`` (0 is the
header), ``line_no`` (the record's first line), ``chunk`` (the piece of the file that line
lies in), ``record`` (its text for :func:`split_fields`, null when its quoting is broken), ``n_fields``
and ``quote_ok``.

Dialect: comma-separated; a cell in double quotes may hold commas, line breaks and
doubled quotes (one quote); spaces and tabs around a cell are dropped, but not inside
quotes; an empty cell is ''; a byte order mark before the first line is dropped;
empty lines between records are skipped. A record's quoting is broken when a quote
sits inside an unquoted cell, text follows a closing quote, or a quote never closes
(the record then runs to the end of the file).

How it scales. Whether a line starts a record depends on the quotes of every
earlier line of its file, a running count; a per-file window would put a huge file
into one task. Lines are therefore cut into chunks of ``chunk_lines`` consecutive
line numbers. A first pass over the quotes alone, without the texts, computes for both
possible quote states at a chunk's start which lines start records; a small per-chunk
table then fixes each chunk's real starting state and record offsets from the chunks
before it. With that table, one pass over the texts places every line and writes it to the
shared checkpoint folder. Records of one line (nearly all) never move again;
only lines of multi-line records are grouped, and only when every line of the
record is well formed, so a stray quote that opens a "cell" spanning a million
lines is reported without collecting those lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import cut_lineage

DEFAULT_CHUNK_LINES = 1 << 16

BOM = "\ufeff"

# Regular expressions of the dialect (Java syntax). IN: text inside an open quoted
# cell; CELL: one complete cell, quoted (with optional spaces and tabs around) or
# unquoted.
_IN = r'(?:[^"]++|"")*+'
_CELL = rf'(?:[ \t]*+"{_IN}"[ \t]*+|[^",]*+)'
# A record on one line.
LINE_WHOLE = rf"^{_CELL}(?:,{_CELL})*\z"
# First line of a record whose last cell continues on the next line.
LINE_OPENS = rf'^(?:{_CELL},)*[ \t]*+"{_IN}\z'
# A line inside a quoted cell that closes it and ends the record.
LINE_CLOSES = rf'^{_IN}"[ \t]*+(?:,{_CELL})*\z'
# A line inside a quoted cell that stays open, or closes it and opens another.
LINE_STAYS_OPEN = rf'^(?:{_IN}"[ \t]*+(?:,{_CELL})*,[ \t]*+")?{_IN}\z'
# One cell after a delimiter; records are prefixed with ',' before extraction.
_FIELD = rf'(,([ \t]*+"{_IN}"[ \t]*+|[^",]*+))'


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def has_quote(text: Column) -> Column:
    """True when the text holds a double quote anywhere."""
    return F.instr(text, '"') > 0


def split_fields(record: Column) -> Column:
    """Cells of a well-formed record text, unquoted and trimmed.

    A record without quotes (nearly all) is split on commas; only quoted records
    take the regular expression path.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 2)

    def clean(f: Column) -> Column:
        quoted = F.replace(F.regexp_replace(f, r'^[ \t]*"|"[ \t]*$', ""), F.lit('""'), F.lit('"'))
        return F.when(f.rlike(r'^[ \t]*"'), quoted).otherwise(F.btrim(f, F.lit(" \t")))

    plain = F.transform(F.split(record, ",", -1), lambda f: F.btrim(f, F.lit(" \t")))
    return F.when(has_quote(record), F.transform(raw, clean)).otherwise(plain)


def chunk_of(line_no: Column, chunk_lines: int) -> Column:
    return F.floor(line_no / F.lit(chunk_lines)).cast("bigint")


def file_chunks(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """``file_id, chunk, first_line``: each chunk of each file, with the file's first line number.

    ``lines`` has ``file_id, chunk, line_no``; with ``files``, only theirs count.
    """
    chunks = lines.groupBy("file_id", "chunk").agg(F.min("line_no").alias("first_line"))
    if files is not None:
        chunks = chunks.join(files.select("file_id"), "file_id", "left_semi")
    return chunks.withColumn("first_line", F.min("first_line").over(Window.partitionBy("file_id")))


def without_mark(text: Column, is_first: Column) -> Column:
    """The line's text, without the byte order mark that a file's first line may start with."""
    return F.when(is_first & text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def first_records(lines: DataFrame, files: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Record 0 of each of ``files``, with the columns of :func:`records`.

    Only the first line with text is parsed. Files whose first record goes on beyond that
    line, or whose first line is a lone byte order mark, go through :func:`records`.
    """
    starts = (
        lines.groupBy("file_id")
        .agg(F.min("line_no").alias("first_line"), F.min(F.when(F.col("text") != "", F.col("line_no"))).alias("line_no"))
        .join(files.select("file_id"), "file_id", "left_semi")
    )
    text = without_mark(F.col("text"), F.col("line_no") == F.col("first_line"))
    heads = cut_lineage(
        lines.select("file_id", "line_no", "text")
        .join(starts, ["file_id", "line_no"])
        .select("file_id", "line_no", text.alias("record"))
        .dropDuplicates(["file_id"]),
        "first-lines",
    )
    alone = (F.col("record") != "") & (_quotes(F.col("record")) % 2 == 0)
    one_line = heads.where(alone).withColumn("record_index", F.lit(0).cast("bigint")).withColumn(
        "quote_ok", is_whole(F.col("record"))
    )
    longer = records(lines, chunk_lines, heads.where(~alone)).where(F.col("record_index") == 0)
    return _with_count(one_line, chunk_lines).unionByName(longer)


def is_whole(text: Column) -> Column:
    """True when the line is one well-formed record."""
    return ~has_quote(text) | text.rlike(LINE_WHOLE)


def field_count(record: Column) -> Column:
    """Number of cells of a well-formed record text."""
    commas = F.length(record) - F.length(F.replace(record, F.lit(","), F.lit("")))
    quoted = F.size(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 0))
    return F.when(has_quote(record), quoted).otherwise(commas + 1)


def _with_count(found: DataFrame, chunk_lines: int) -> DataFrame:
    return found.select(
        "file_id",
        "record_index",
        "line_no",
        chunk_of(F.col("line_no"), chunk_lines).alias("chunk"),
        "quote_ok",
        F.when(F.col("quote_ok"), F.col("record")).alias("record"),
        F.when(F.col("quote_ok"), field_count(F.col("record"))).alias("n_fields"),
    )


def one_of_each_line(lines: DataFrame) -> DataFrame:
    """``lines`` without copies of a line."""
    before = F.lag("line_no").over(Window.partitionBy("file_id", "chunk").orderBy("line_no"))
    return lines.withColumn("_prev", before).where("_prev is null or _prev != line_no").drop("_prev")


def chunk_starts(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """What each chunk of a file needs to know of the chunks before it, as a small written table.

    ``file_id, chunk, first_line`` (of the file), ``inside`` (1 when the chunk starts inside an open
    quote), ``starts_before`` (records that started earlier) and ``last_start_before`` (the last one's
    line). ``lines`` has ``file_id, chunk, line_no, text``; only their numbers and quotes are shuffled.
    """
    text = F.col("text")
    marks = lines.select(
        "file_id", "chunk", "line_no", (_quotes(text) % 2).alias("odd"), (text != "").alias("filled"), (text == BOM).alias("mark")
    )
    marks = one_of_each_line(marks.join(file_chunks(lines, files), ["file_id", "chunk"]))
    before = Window.partitionBy("file_id", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("filled", F.col("filled") & ~(F.col("mark") & (F.col("line_no") == F.col("first_line"))))
    marks = marks.withColumn("state", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    # Which lines start records, for both possible quote states at the chunk's start.
    starts = [F.col("filled") & (F.col("state") == state) for state in (0, 1)]
    chunks = marks.groupBy("file_id", "chunk").agg(
        F.min("first_line").alias("first_line"),
        F.sum("odd").alias("odd"),
        *(F.count(F.when(s, 1)).alias(f"starts{i}") for i, s in enumerate(starts)),
        *(F.max(F.when(s, F.col("line_no"))).alias(f"last{i}") for i, s in enumerate(starts)),
    )
    earlier = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("inside", (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2).cast("int"))
    real = {c: F.when(F.col("inside") == 0, F.col(f"{c}0")).otherwise(F.col(f"{c}1")) for c in ("starts", "last")}
    chunks = chunks.withColumns(real).select(
        "file_id",
        "chunk",
        "first_line",
        "inside",
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts_before"),
        F.max("last").over(earlier).alias("last_start_before"),
    )
    return cut_lineage(chunks, "chunk-starts")


def records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, files: DataFrame | None = None) -> DataFrame:
    """CSV records of numbered lines; see the module docstring for columns and rules.

    ``lines`` may hold the same (file_id, line_no) more than once; copies are one line.
    With ``files`` (``file_id``), only the lines of these files are read. Lines are joined
    and shuffled by file and chunk, never by file alone. The records are written tables, so
    they can be read again and again.
    """
    base = lines.select("file_id", "line_no", "text", chunk_of(F.col("line_no"), chunk_lines).alias("chunk"))
    base = one_of_each_line(base.join(chunk_starts(base, files), ["file_id", "chunk"]))
    base = base.withColumn("text", without_mark(F.col("text"), F.col("line_no") == F.col("first_line")))

    w = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    q = _quotes(F.col("text")) % 2
    placed = base.withColumn("q", q)
    placed = placed.withColumn("par_before", (F.col("inside") + F.coalesce(F.sum("q").over(before), F.lit(0))) % 2)
    placed = placed.withColumn("par_after", (F.col("par_before") + F.col("q")) % 2)
    placed = placed.withColumn("is_start", (F.col("par_before") == 0) & (F.col("text") != ""))
    starts_earlier = F.col("starts_before") + F.coalesce(F.sum(F.col("is_start").cast("int")).over(before), F.lit(0))
    rec_line = F.coalesce(F.max(F.when(F.col("is_start"), F.col("line_no"))).over(upto), F.col("last_start_before"))
    # Texts are shuffled and written here, once; every later branch reads what it needs of the result.
    placed = cut_lineage(
        placed.select(
            "file_id",
            "line_no",
            "text",
            "par_before",
            "par_after",
            "is_start",
            starts_earlier.cast("bigint").alias("starts_earlier"),
            rec_line.alias("rec_line"),
        ),
        "csv-lines",
    )

    single = placed.where(F.col("is_start") & (F.col("par_after") == 0)).select(
        "file_id",
        F.col("starts_earlier").alias("record_index"),
        "line_no",
        F.col("text").alias("record"),
        is_whole(F.col("text")).alias("quote_ok"),
    )

    parts = placed.where((F.col("is_start") & (F.col("par_after") == 1)) | (F.col("par_before") == 1))
    line_ok = (
        F.when(F.col("is_start"), F.col("text").rlike(LINE_OPENS))
        .when(F.col("par_after") == 0, F.col("text").rlike(LINE_CLOSES))
        .otherwise(F.col("text").rlike(LINE_STAYS_OPEN))
    )
    spans = parts.groupBy("file_id", "rec_line").agg(
        F.min(F.when(F.col("is_start"), F.col("starts_earlier"))).alias("record_index"),
        F.bool_and(line_ok).alias("lines_ok"),
        F.bool_or(F.col("par_after") == 0).alias("closed"),
    )
    spans = spans.withColumn("quote_ok", F.col("lines_ok") & F.col("closed"))
    good = spans.where("quote_ok").select("file_id", "rec_line")
    texts = (
        parts.join(good, ["file_id", "rec_line"], "left_semi")
        .groupBy("file_id", "rec_line")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
        .select("file_id", "rec_line", F.array_join(F.col("_lines.text"), "\n").alias("record"))
    )
    multi = spans.join(texts, ["file_id", "rec_line"], "left").select(
        "file_id",
        F.col("record_index").cast("bigint").alias("record_index"),
        F.col("rec_line").alias("line_no"),
        "record",
        "quote_ok",
    )

    return _with_count(single.unionByName(cut_lineage(multi, "long-records")), chunk_lines)
