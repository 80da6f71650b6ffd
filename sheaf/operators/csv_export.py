"""Users rows as CSV records with dotted headers, the inverse of nesting.

Objects are opened level by level within each row, so nothing is shuffled until the files are
written. Every file holds records of one header; a header that many people share gets as many
files as its records need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.json import is_json_document
from sheaf.functions.text import unicode_trim
from sheaf.operators.mapping import PERSON_KEYS
from sheaf.plans.loading import REQUIRED_HEADER
from sheaf.session import cut_lineage, use_document_json_rules

FILE_ROWS = 1_000_000
FILE_BYTES = 64 << 20  # text that one task sorts in memory


def _is_object(node: Column) -> Column:
    return F.schema_of_variant(node).startswith("OBJECT")


def opened(nodes: Column) -> Column:
    """``nodes`` (``path, node``) with each object replaced by its members. An empty object becomes a null leaf."""

    def members(n: Column) -> Column:
        held = F.map_entries(n["node"].cast("map<string, variant>"))
        inner = F.transform(held, lambda e: F.struct(n["column"].alias("column"), F.array_append(n["path"], e["key"]).alias("path"), e["value"].alias("node")))
        empty = F.array(F.struct(n["column"].alias("column"), n["path"].alias("path"), F.parse_json(F.lit("null")).alias("node")))
        return F.when(~_is_object(n["node"]), F.array(n)).when(F.size(held) == 0, empty).otherwise(inner)

    return F.flatten(F.transform(nodes, members))


def csv_records(users: DataFrame) -> DataFrame:
    """``id, header, fields``: the CSV record of every row of ``users``.

    The first name holds the whole name, the last name is empty. The fields of both JSON columns
    follow in byte order of their dotted names. Header and fields are null for rows that loading
    could not give back: with values other than strings, empty objects, keys that are empty, hold
    dots or outer white space or mean something else to the loader, or such white space around the name.
    """
    use_document_json_rules(users.sparkSession)

    def root(column: str, *path: str) -> Column:
        node = F.coalesce(F.try_parse_json(column), F.parse_json(F.lit("null")))  # no document is an unusable leaf
        at = F.array(*map(F.lit, path)).cast("array<string>")
        return F.when(F.col(column).isNotNull(), F.struct(F.lit(column).alias("column"), at.alias("path"), node.alias("node")))

    roots = F.filter(F.array(root("address", "address"), root("additional_info")), lambda n: n.isNotNull())
    sound = reduce(lambda a, b: a & b, (F.col(c).isNull() | is_json_document(F.col(c)) for c in ("address", "additional_info")))
    rows = users.select("id", "name", "age", sound.alias("sound"), roots.alias("nodes"))
    while True:
        rows = cut_lineage(rows.withColumn("nodes", opened(F.col("nodes"))), "csv-fields")
        if rows.filter(F.exists("nodes", lambda n: _is_object(n["node"]))).isEmpty():
            break
    leaves = F.transform(
        "nodes",
        lambda n: F.struct(
            F.array_join(n["path"], ".").alias("name"),
            F.when(F.schema_of_variant(n["node"]) == "STRING", F.try_variant_get(n["node"], "$", "string")).alias("value"),
            n["path"].alias("path"),
            n["column"].alias("column"),
        ),
    )

    def usable(leaf: Column) -> Column:
        keys = F.forall(leaf["path"], lambda key: (key != "") & ~F.contains(key, F.lit(".")))
        top = F.try_element_at(leaf["path"], F.lit(1))
        placed = F.when(leaf["column"] == "address", F.size(leaf["path"]) > 1).otherwise(top.isNotNull() & ~top.isin(*PERSON_KEYS))
        return leaf["value"].isNotNull() & keys & placed & (unicode_trim(leaf["name"]) == leaf["name"])

    name = F.col("name")
    fits = F.col("sound") & (unicode_trim(name) == name) & (name != "") & F.col("age").isNotNull() & F.forall("leaves", usable)
    required = F.array(*map(F.lit, REQUIRED_HEADER))
    first = F.array(name, F.lit(""), F.col("age").cast("string"))
    rows = rows.withColumn("leaves", F.array_sort(leaves)).withColumn("fits", fits)
    return rows.select(
        "id",
        F.when(F.col("fits"), F.concat(required, F.col("leaves.name"))).alias("header"),
        F.when(F.col("fits"), F.concat(first, F.col("leaves.value"))).alias("fields"),
    )


def csv_line(cells: Column) -> Column:
    """One CSV record with every cell in quotes."""
    return F.array_join(F.transform(cells, lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))), ",")


def write_csv(records: DataFrame, folder: str, file_rows: int = FILE_ROWS, file_bytes: int = FILE_BYTES) -> None:
    """Write ``records`` (see :func:`csv_records`) as CSV files below ``folder``, each starting with its header.

    Records without a header are left out. A file holds about ``file_rows`` records or
    ``file_bytes`` of text, whichever is less, because one task orders it.
    """
    placed = records.filter("header is not null").select("id", csv_line(F.col("header")).alias("head"), csv_line(F.col("fields")).alias("line"))
    placed = placed.withColumn("layout", F.sha2("head", 256))
    n_bytes = F.sum((F.octet_length("head") + F.octet_length("line")).cast("long"))
    sizes = placed.groupBy("layout").agg(F.ceil(F.greatest(F.count("*") / file_rows, n_bytes / file_bytes)).alias("files"))
    # Written, so that Spark knows how small it is and need not shuffle the records by header.
    sizes = cut_lineage(sizes, "csv-sizes")
    in_file = Window.partitionBy("layout", "part").orderBy("id")
    (
        placed.join(sizes, "layout")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("files")))
        .withColumn("at", F.row_number().over(in_file))
        .select("layout", "part", F.when(F.col("at") == 1, F.concat("head", F.lit("\n"), "line")).otherwise(F.col("line")).alias("line"))
        .write.partitionBy("layout", "part")
        .text(folder)
    )
