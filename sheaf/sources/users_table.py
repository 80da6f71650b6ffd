"""The users table: a Parquet dataset with one partition per load.

Rows: ``id bigint`` (unique), ``name string``, ``age int``, ``address string`` and
``additional_info string`` (JSON object text, nullable). Each load writes its own
``load_id=...`` partition folder, so writing the same load
again (a retried job, a replayed stream batch) replaces its rows instead of
doubling them, and loads never rewrite each other's files. Rows loaded from CSV
files also keep where they came from (``source_file_id``, ``source_record_no``,
``source_line_no``); readers of the table see only the five user columns.

A table can sit on top of rows stored earlier elsewhere (``earlier``, read-only):
scans and the highest id then cover both, and new loads go to the table's folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("age", T.IntegerType(), False),
        T.StructField("address", T.StringType(), True),
        T.StructField("additional_info", T.StringType(), True),
    ]
)
USER_COLUMNS = [f.name for f in USERS_SCHEMA.fields]
SOURCE_COLUMNS = ["source_file_id", "source_record_no", "source_line_no"]
LOAD_COLUMN = "load_id"
_STORED_SCHEMA = T.StructType(
    USERS_SCHEMA.fields
    + [T.StructField(c, T.LongType(), True) for c in SOURCE_COLUMNS]
    + [T.StructField(LOAD_COLUMN, T.StringType(), True)]
)


class UsersTable:
    """A users table stored at ``path``; see the module docstring for its layout."""

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.earlier = earlier.select(*USER_COLUMNS) if earlier is not None else None

    def exists(self) -> bool:
        try:
            self._own().schema
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return False
            raise
        return True

    def create(self) -> "UsersTable":
        """Create the empty table when absent; an existing table is left as it is."""
        if not self.exists():
            empty = self.spark.createDataFrame([], _STORED_SCHEMA)
            empty.write.mode("errorifexists").partitionBy(LOAD_COLUMN).parquet(self.path)
        return self

    def _own(self) -> DataFrame:
        return self.spark.read.format("parquet").schema(_STORED_SCHEMA).load(self.path)

    def scan(self, columns: list[str] | None = None) -> DataFrame:
        """The stored rows; only the requested columns are read from the files."""
        cols = columns or USER_COLUMNS
        own = self._own().select(*cols)
        return own if self.earlier is None else self.earlier.select(*cols).unionByName(own)

    def load_rows(self, load_id: str) -> DataFrame:
        """The rows of one load with their source columns."""
        return self._own().where(F.col(LOAD_COLUMN) == load_id).select(*USER_COLUMNS, *SOURCE_COLUMNS)

    def loaded_rows(self) -> DataFrame:
        """Every row of this table's own loads that came from a file, with its source columns."""
        return self._own().where(F.col("source_file_id").isNotNull()).select(*USER_COLUMNS, *SOURCE_COLUMNS)

    def max_id(self, excluding_load: str | None = None) -> int:
        """Highest stored id, 0 when empty; a load being rewritten can be left out."""
        own = self._own()
        if excluding_load is not None:
            own = own.where(F.col(LOAD_COLUMN) != excluding_load)
        ids = own.select("id")
        if self.earlier is not None:
            ids = self.earlier.select("id").unionByName(ids)
        value = ids.agg(F.max("id")).first()[0]
        return int(value or 0)

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Write ``rows`` (the five columns with ids set, optionally the source columns) as load ``load_id``.

        Writing a load id again replaces that load's rows, also by none. ``load_id`` holds
        letters, digits and dashes only.
        """
        present = set(rows.columns)
        out = rows.select(
            *[F.col(f.name).cast(f.dataType) for f in USERS_SCHEMA.fields],
            *[(F.col(c) if c in present else F.lit(None)).cast("bigint").alias(c) for c in SOURCE_COLUMNS],
        )
        out.write.mode("overwrite").parquet(f"{self.path}/{LOAD_COLUMN}={load_id}")


# Reference SQL (DuckDB dialect) over a ``user_store`` view: a table created
# over stored rows holds exactly those rows, and a scan returns the chosen columns.
STORED_ROWS_SQL = "SELECT id, name, age, address, additional_info FROM user_store"
ID_AGE_SCAN_SQL = "SELECT id, age FROM user_store"
