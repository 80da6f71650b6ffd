"""Column functions for the loader's lenient text rules.

The loader accepts hand-made CSV exports, so names and numbers are read the way a
forgiving parser reads them: surrounding white space of every Unicode kind is
dropped, and a number is the leading run of digits of a cell ('35.9' is 35).
Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming: ASCII space, tab and line breaks, every Unicode space
# separator, the line and paragraph separators and the byte order mark.
WHITE_SPACE = r"[\s\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

_TRIM = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z"
_LEADING_INT = rf"^{WHITE_SPACE}*([+-]?[0-9]+)"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner spacing is kept."""
    return F.regexp_replace(_col(c), F.lit(_TRIM), F.lit(""))


def leading_int_text(c: Column | str) -> Column:
    """The optional sign and digits at the start of the text, or '' when there are none.

    A null input gives ''.
    """
    return F.coalesce(F.regexp_extract(_col(c), _LEADING_INT, 1), F.lit(""))


def lenient_int(c: Column | str) -> Column:
    """Parse the leading base-10 integer of a text as an int.

    Returns a struct ``(value int, status string)``: status is ``ok``, ``none`` when
    the text has no leading digit (null, '', 'n/a', '.5', '- 5') or
    ``out_of_range`` when the integer does not fit a 32-bit int.
    """
    return parsed_int(leading_int_text(c))


def parsed_int(digits: Column) -> Column:
    """:func:`lenient_int` of a text whose :func:`leading_int_text` is ``digits``."""
    parsed = F.when(digits != "", digits.try_cast("int"))
    status = (
        F.when(digits == "", F.lit("none"))
        .when(parsed.isNull(), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(parsed.alias("value"), status.alias("status"))


def listing_limit(c: Column | str, default: int = 100, lowest: int = 1, highest: int = 500) -> Column:
    """Rows a listing returns for a raw ``limit`` parameter.

    The leading integer is read like a JavaScript ``parseInt``, as a double, so any
    digit count works. Absent, no digits or zero give ``default``; the rest is
    clamped to ``[lowest, highest]``.
    """
    digits = leading_int_text(c)
    number = F.when(digits != "", digits.try_cast("double"))
    picked = F.when(number.isNull() | (number == 0), F.lit(float(default))).otherwise(number)
    return F.least(F.greatest(picked, F.lit(float(lowest))), F.lit(float(highest))).cast("int")


def effective_batch_size(c: Column | str, default: int = 1000) -> Column:
    """Insert batch size from the raw setting text.

    Null, no digits, zero or a value beyond bigint give ``default``; a negative
    value acts as 1 (one row per insert); other values are used as they are.
    """
    digits = leading_int_text(c)
    number = F.when(digits != "", digits.try_cast("bigint"))
    return (
        F.when(number.isNull() | (number == 0), F.lit(default).cast("bigint"))
        .when(number < 0, F.lit(1).cast("bigint"))
        .otherwise(number)
    )


# Reference SQL (DuckDB dialect) over a ``csv_files`` view, used to test
# :func:`effective_batch_size`; the white-space class is :data:`WHITE_SPACE`.
EFFECTIVE_BATCH_SIZE_SQL = r"""
    SELECT file_id,
           CAST(CASE WHEN v IS NULL OR v = 0 THEN 1000 WHEN v < 0 THEN 1 ELSE v END AS BIGINT) AS batch_size
    FROM (SELECT file_id,
                 TRY_CAST(nullif(regexp_extract(batch_size, '^[\s\x{0B}\p{Zs}\x{2028}\x{2029}\x{FEFF}]*([+-]?[0-9]+)', 1), '')
                          AS BIGINT) AS v
          FROM csv_files) f"""
