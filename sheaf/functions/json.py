"""Column functions that turn dotted cells into nested JSON objects.

A record is handled as an array of *leaves*: ``struct<segs array<string>, value string,
pos int>``, where ``segs`` is a dotted name split on '.', with empty segments dropped,
and ``pos`` is the cell's position. Setting cells in order, each one replacing
whatever lies on its path, leaves exactly the cells that no later cell touches: a
later cell with an equal path, a shorter path it extends, or a longer path that
extends it, removes it. What remains is prefix-free, so a JSON object can be written
from the sorted leaves in one pass, with no fixed schema and any depth.

All of this is built from Spark's higher-order functions (``filter``, ``exists``,
``transform``, ``aggregate``), so it runs on the executors without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def path_segments(name: Column) -> Column:
    """Split a dotted name on '.', dropping empty segments ('a..b' and '.a.b.' are a.b)."""
    return F.filter(F.split(name, r"\.", -1), lambda s: s != "")


def _is_prefix(a: Column, b: Column) -> Column:
    """True when array ``a`` is a prefix of (or equal to) array ``b``."""
    return (F.size(a) <= F.size(b)) & (F.slice(b, 1, F.size(a)) == a)


def surviving_leaves(leaves: Column) -> Column:
    """Keep the leaves that no later leaf overwrites (equal, prefix or extending path)."""
    return F.filter(
        leaves,
        lambda e: ~F.exists(
            leaves,
            lambda f: (f["pos"] > e["pos"]) & (_is_prefix(f["segs"], e["segs"]) | _is_prefix(e["segs"], f["segs"])),
        ),
    )


def json_string(s: Column) -> Column:
    """A JSON string literal (quoted and escaped) for a text value."""
    j = F.to_json(F.struct(s.alias("k")))  # {"k":"..."}
    return F.substring(j, F.lit(6), F.length(j) - F.lit(6))


# The stored JSON document form: ", " between members and ": " after each key, keys
# of every object ordered by their length in bytes, then by their bytes.
MEMBER_SEP = ", "
KEY_SEP = ": "


def _document_order(leaves: Column, payload: str) -> Column:
    """Leaves (``segs`` and ``payload``) sorted so that every object's keys come in document order."""
    keyed = F.transform(
        leaves,
        lambda e: F.struct(
            F.transform(e["segs"], lambda s: F.struct(F.octet_length(s).alias("n"), s.alias("s"))).alias("k"),
            e["segs"].alias("segs"),
            e[payload].alias(payload),
        ),
    )
    return F.transform(F.sort_array(keyed), lambda e: F.struct(e["segs"].alias("segs"), e[payload].alias(payload)))


def _joint(prev: Column, segs: Column) -> Column:
    """Text between the previous leaf's value and this leaf's value.

    It closes the objects the previous leaf opened beyond the common prefix, opens
    this leaf's own, and writes its key. The first leaf opens the whole object.
    """
    m = F.least(F.size(prev), F.size(segs)) - 1
    common = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
        F.lit(0),
        lambda a, k: F.when(
            (k <= m) & (a == k - 1) & (F.try_element_at(prev, k) == F.try_element_at(segs, k)), k
        ).otherwise(a),
    )
    close = F.when(F.size(prev) == 0, F.lit("{")).otherwise(
        F.concat(F.repeat(F.lit("}"), F.size(prev) - 1 - common), F.lit(MEMBER_SEP))
    )
    opens = F.array_join(
        F.transform(
            F.slice(segs, common + 1, F.size(segs) - 1 - common),
            lambda s: F.concat(json_string(s), F.lit(KEY_SEP + "{")),
        ),
        "",
    )
    return F.concat(close, opens, json_string(F.try_element_at(segs, F.lit(-1))), F.lit(KEY_SEP))


def _closing(prev: Column) -> Column:
    return F.concat(F.repeat(F.lit("}"), F.greatest(F.size(prev) - 1, F.lit(0))), F.lit("}"))


def subtree(leaves: Column, key: str) -> Column:
    """Leaves under top-level ``key`` (path longer than one segment), with ``key`` removed."""
    return F.transform(
        F.filter(leaves, lambda e: (F.try_element_at(e["segs"], F.lit(1)) == key) & (F.size(e["segs"]) > 1)),
        lambda e: F.struct(
            F.slice(e["segs"], 2, F.size(e["segs"]) - 1).alias("segs"), e["value"].alias("value"), e["pos"].alias("pos")
        ),
    )


def without_keys(leaves: Column, keys: list[str]) -> Column:
    """Leaves whose top-level key is none of ``keys``."""
    return F.filter(leaves, lambda e: ~F.try_element_at(e["segs"], F.lit(1)).isin(*keys))


def is_json_document(text: Column) -> Column:
    """True when the text is exactly one JSON document (no trailing text).

    Spark's JSON parser stops after the first value, so the text is also parsed
    wrapped as an array element and as an object member: trailing text breaks at
    least one of them. Duplicate object keys are accepted only when the session
    allows them (``spark.sql.variant.allowDuplicateKeys``), as the loader sets.
    """
    return (
        F.try_parse_json(text).isNotNull()
        & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )


# Characters a JSON string must escape: quote, backslash and control characters.
_NEEDS_ESCAPE = r'["\\\x00-\x1f]'


def fast_json_string(s: Column) -> Column:
    """:func:`json_string`, skipping the JSON writer for text that needs no escaping."""
    return F.when(s.rlike(_NEEDS_ESCAPE), json_string(s)).otherwise(F.concat(F.lit('"'), s, F.lit('"')))


def leaves_to_template(leaves: Column) -> Column:
    """A JSON object layout for prefix-free leaves whose ``pos`` names a cell, not a value.

    Returns ``struct<pieces array<struct<text, pos>>, tail>``: the object text is
    each piece's ``text`` followed by the JSON string of cell ``pos``, then
    ``tail``, in the stored document form (:data:`MEMBER_SEP`, :data:`KEY_SEP`). Null when
    there are no leaves. Built once per header, so records only fill in their values
    (:func:`fill_template`).
    """
    ordered = _document_order(leaves, "pos")
    start = F.struct(
        F.array().cast("array<struct<text:string,pos:int>>").alias("out"),
        F.array().cast("array<string>").alias("prev"),
    )

    def step(acc: Column, e: Column) -> Column:
        piece = F.struct(_joint(acc["prev"], e["segs"]).alias("text"), e["pos"].cast("int").alias("pos"))
        return F.struct(F.concat(acc["out"], F.array(piece)).alias("out"), e["segs"].alias("prev"))

    def finish(acc: Column) -> Column:
        return F.struct(acc["out"].alias("pieces"), _closing(acc["prev"]).alias("tail"))

    return F.when(F.size(leaves) > 0, F.aggregate(ordered, start, step, finish))


def fill_template(template: Column, cells: Column) -> Column:
    """The JSON object text of a :func:`leaves_to_template` layout filled with ``cells``; null for a null layout."""
    body = F.array_join(
        F.transform(
            template["pieces"],
            lambda p: F.concat(p["text"], fast_json_string(F.try_element_at(cells, p["pos"]))),
        ),
        "",
    )
    return F.when(template.isNotNull(), F.concat(body, template["tail"]))
