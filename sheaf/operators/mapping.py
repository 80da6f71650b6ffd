"""Map nested person records to users-table rows.

A users row is ``name, age, address, additional_info``:

* ``name``: trimmed first name, one space, trimmed last name, trimmed again; a
  missing part counts as ''.
* ``age``: the leading base-10 integer of the age text ('35.9' is 35).
* ``address``: the ``address`` subtree as a JSON object, or, when the record holds a
  bare ``address`` cell, that cell's text as a JSON document; null when absent or
  empty.
* ``additional_info``: every other top-level field as a JSON object; ``name`` (with
  any ``name.*`` field besides the two parts) and ``age`` are left out; null when
  nothing is left.

A record is kept out of the table by its first error, checked in this order:
``empty_name``, ``invalid_age`` (no leading integer), ``age_out_of_range`` (does not
fit int) and ``invalid_json`` (a bare address that is not one JSON document).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import json as J
from sheaf.functions.text import leading_int_text, lenient_int, parsed_int, unicode_trim
from sheaf.session import cut_lineage

PERSON_KEYS = ["name", "age", "address"]

MOST_SHAPES = 10_000  # record layouts that are broadcast, a few kilobytes each


def full_name(first: Column, last: Column) -> Column:
    """trim(trim(first) + ' ' + trim(last)); null parts count as ''."""
    f = unicode_trim(F.coalesce(first, F.lit("")))
    l_ = unicode_trim(F.coalesce(last, F.lit("")))
    return unicode_trim(F.concat(f, F.lit(" "), l_))


def last_cell_value(cells: Column, path: str) -> Column:
    """Value of the last ``cells`` entry whose path is exactly ``path`` (null when none)."""
    return F.try_element_at(F.filter(cells, lambda c: c["path"] == path), F.lit(-1))["value"]


def checked_rows(
    records: DataFrame,
    keys: list[str],
    name: Column,
    age_text: Column,
    address: Column,
    additional_info: Column,
    bare_address: Column | None = None,
    earlier_error: Column | None = None,
) -> DataFrame:
    """``keys`` of each record with ``name, age, address, additional_info, error`` from its mapped parts.

    The first error that applies is kept: ``earlier_error``, ``empty_name``,
    ``invalid_age``, ``age_out_of_range``, ``invalid_json`` (a non-empty bare address
    that is not one JSON document). A row with an error keeps only its name.
    """
    # In steps, so that each part is worked out once and not wherever it is used.
    parts = records.withColumns({"_name": name, "_age_digits": leading_int_text(age_text)})
    parsed = parsed_int(F.col("_age_digits"))
    bad_json = F.lit(False)
    if bare_address is not None:
        bad_json = F.coalesce(bare_address != "", F.lit(False)) & ~F.coalesce(
            J.is_json_document(bare_address), F.lit(False)
        )
    error = (
        F.when(F.col("_name") == "", F.lit("empty_name"))
        .when(parsed["status"] == "none", F.lit("invalid_age"))
        .when(parsed["status"] == "out_of_range", F.lit("age_out_of_range"))
        .when(bad_json, F.lit("invalid_json"))
    )
    if earlier_error is not None:
        error = F.coalesce(earlier_error, error)
    ok = F.col("_error").isNull()
    return parts.withColumn("_error", error).select(
        *keys,
        F.col("_name").alias("name"),
        F.when(ok, parsed["value"]).alias("age"),
        F.when(ok, address).alias("address"),
        F.when(ok, additional_info).alias("additional_info"),
        F.col("_error").alias("error"),
    )


def record_shape(cells: Column) -> Column:
    """A record's shape: each cell's path and whether its value is null.

    Records of one shape nest the same way, so their layout is worked out once.
    """
    return F.transform(cells, lambda c: F.struct(c["path"].alias("path"), c["value"].isNull().alias("skip")))


def _last_position(shape: Column, path: str) -> Column:
    """1-based position of the last cell whose path is exactly ``path``, or null."""
    hits = F.filter(F.transform(shape, lambda c, i: F.when(c["path"] == path, i + 1)), lambda x: x.isNotNull())
    return F.try_element_at(hits, F.lit(-1)).cast("int")


def shape_layouts(records: DataFrame) -> DataFrame:
    """One row per distinct record shape with its layout.

    ``shape``; ``first_pos``, ``last_pos``, ``age_pos`` (cells giving the name parts
    and the age text); JSON templates (:func:`sheaf.functions.json.leaves_to_template`)
    of the whole nested record, of its address subtree and of its other fields.
    The table has one row per shape, not per record.
    """
    shapes = records.select(record_shape(F.col("cells")).alias("shape")).distinct()
    entries = F.transform(
        F.col("shape"),
        lambda c, i: F.struct(
            J.path_segments(c["path"]).alias("segs"),
            F.lit(None).cast("string").alias("value"),
            (i + 1).cast("int").alias("pos"),
            c["skip"].alias("skip"),
        ),
    )
    usable = F.filter(entries, lambda e: (F.size(e["segs"]) > 0) & ~e["skip"])
    kept = J.surviving_leaves(usable)
    return shapes.select(
        "shape",
        _last_position(F.col("shape"), "name.firstName").alias("first_pos"),
        _last_position(F.col("shape"), "name.lastName").alias("last_pos"),
        _last_position(F.col("shape"), "age").alias("age_pos"),
        J.leaves_to_template(kept).alias("nested_template"),
        J.leaves_to_template(J.subtree(kept, "address")).alias("address_template"),
        J.leaves_to_template(J.without_keys(kept, PERSON_KEYS)).alias("residual_template"),
    )


def with_layout(records: DataFrame) -> DataFrame:
    """Records with their shape's layout and ``_values`` (the cell values in order).

    Shapes are far fewer than records, so their layouts are broadcast and the records stay
    where they are. Above MOST_SHAPES the layouts are too large for that; with so many
    shapes, a shuffle by shape spreads the records well.
    """
    layouts = cut_lineage(shape_layouts(records), "layouts")
    if layouts.count() <= MOST_SHAPES:
        layouts = F.broadcast(layouts)
    return (
        records.withColumn("shape", record_shape(F.col("cells")))
        .join(layouts, "shape")
        .withColumn("_values", F.col("cells.value"))
    )


def _cell(pos: str) -> Column:
    return F.try_element_at(F.col("_values"), F.col(pos))


def map_dotted_records(records: DataFrame) -> DataFrame:
    """Map pre-split records (``record_id``, ``cells``) to users rows with their first error.

    Output: ``record_id, name, age, address, additional_info, error``. Name and age
    come from the last cell of their exact path; address and additional_info from
    the nested record, filled into the templates of the record's shape.
    """
    v = F.col("_values")
    return checked_rows(
        with_layout(records),
        ["record_id"],
        full_name(_cell("first_pos"), _cell("last_pos")),
        _cell("age_pos"),
        J.fill_template(F.col("address_template"), v),
        J.fill_template(F.col("residual_template"), v),
    )


def nest_dotted(records: DataFrame) -> DataFrame:
    """``record_id``, ``nested``: each record's cells as one nested JSON object ('{}' when none)."""
    nested = F.coalesce(J.fill_template(F.col("nested_template"), F.col("_values")), F.lit("{}"))
    return with_layout(records).select("record_id", nested.alias("nested"))


def full_names(records: DataFrame) -> DataFrame:
    """``record_id``, ``name`` for pre-split records."""
    c = F.col("cells")
    return records.select("record_id", full_name(last_cell_value(c, "name.firstName"), last_cell_value(c, "name.lastName")).alias("name"))


def lenient_ages(records: DataFrame) -> DataFrame:
    """``record_id``, ``value``, ``status``: the leading integer of each record's age text."""
    parsed = lenient_int(last_cell_value(F.col("cells"), "age"))
    return records.select("record_id", parsed["value"].alias("value"), parsed["status"].alias("status"))


def extract_subtree(records: DataFrame) -> DataFrame:
    """``record_id``, ``address``: the address subtree as JSON, null when the record has none."""
    address = J.fill_template(F.col("address_template"), F.col("_values"))
    return with_layout(records).select("record_id", address.alias("address"))


def pack_residual(records: DataFrame) -> DataFrame:
    """``record_id``, ``additional_info``: every other top-level field as JSON, or null."""
    rest = J.fill_template(F.col("residual_template"), F.col("_values"))
    return with_layout(records).select("record_id", rest.alias("additional_info"))


def empty_names(records: DataFrame) -> DataFrame:
    """Records whose joined name is empty: ``record_id, first, last`` (raw values)."""
    c = F.col("cells")
    first, last = last_cell_value(c, "name.firstName"), last_cell_value(c, "name.lastName")
    return records.where(full_name(first, last) == "").select("record_id", first.alias("first"), last.alias("last"))


def ages_without_integer(records: DataFrame) -> DataFrame:
    """Records with a name whose age text has no leading integer: ``record_id, age_text``."""
    c = F.col("cells")
    name = full_name(last_cell_value(c, "name.firstName"), last_cell_value(c, "name.lastName"))
    age_text = last_cell_value(c, "age")
    return records.where((name != "") & (lenient_int(age_text)["status"] == "none")).select(
        "record_id", age_text.alias("age_text")
    )


def constraint_violations(records: DataFrame) -> DataFrame:
    """Records that pass the name and age checks but the table refuses: ``record_id, error, age_text``."""
    c = F.col("cells")
    name = full_name(last_cell_value(c, "name.firstName"), last_cell_value(c, "name.lastName"))
    age_text = last_cell_value(c, "age")
    status = lenient_int(age_text)["status"]
    return records.where((name != "") & (status == "out_of_range")).select(
        "record_id", F.lit("age_out_of_range").alias("error"), age_text.alias("age_text")
    )


# Reference SQL (DuckDB dialect) over a ``dotted_records`` view, used to test the
# name and age rules. The white-space class matches the loader's (tab, line
# breaks, Unicode space separators, U+2028, U+2029, U+FEFF).
_WS_SQL = r"[\s\x{0B}\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

_PARTS_SQL = rf"""
    SELECT record_id,
           list_filter(cells, lambda c: c.path = 'name.firstName')[-1].value AS first,
           list_filter(cells, lambda c: c.path = 'name.lastName')[-1].value AS last,
           list_filter(cells, lambda c: c.path = 'age')[-1].value AS age_text
    FROM dotted_records"""

_NAMED_SQL = rf"""
    SELECT *,
           regexp_replace(
               regexp_replace(coalesce(first, ''), '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') || ' ' ||
               regexp_replace(coalesce(last, ''), '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'),
               '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS name,
           TRY_CAST(nullif(regexp_extract(age_text, '^{_WS_SQL}*([+-]?[0-9]+)', 1), '') AS HUGEINT) AS age_number,
           nullif(regexp_extract(age_text, '^{_WS_SQL}*([+-]?[0-9]+)', 1), '') IS NOT NULL AS has_digits
    FROM ({_PARTS_SQL}) p"""

FULL_NAME_SQL = f"SELECT record_id, name FROM ({_NAMED_SQL}) n"

LENIENT_INT_SQL = f"""
    SELECT record_id,
           CASE WHEN age_number BETWEEN -2147483648 AND 2147483647 THEN CAST(age_number AS INTEGER) END AS value,
           CASE WHEN NOT has_digits THEN 'none'
                WHEN age_number BETWEEN -2147483648 AND 2147483647 THEN 'ok'
                ELSE 'out_of_range' END AS status
    FROM ({_NAMED_SQL}) n"""

EMPTY_NAMES_SQL = f"SELECT record_id, first, last FROM ({_NAMED_SQL}) n WHERE name = ''"

AGES_WITHOUT_INTEGER_SQL = f"SELECT record_id, age_text FROM ({_NAMED_SQL}) n WHERE name <> '' AND NOT has_digits"

CONSTRAINT_VIOLATIONS_SQL = f"""
    SELECT record_id, 'age_out_of_range' AS error, age_text
    FROM ({_NAMED_SQL}) n
    WHERE name <> '' AND has_digits AND (age_number IS NULL OR age_number NOT BETWEEN -2147483648 AND 2147483647)"""

NEW_ROW_IDS_SQL = f"""
    SELECT record_id,
           CAST((SELECT coalesce(max(id), 0) FROM user_store) + row_number() OVER (ORDER BY record_id) AS BIGINT) AS id
    FROM ({_NAMED_SQL}) n
    WHERE name <> '' AND age_number BETWEEN -2147483648 AND 2147483647"""
