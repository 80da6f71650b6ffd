"""Words of a text: maximal runs of characters other than ASCII white space.

In UTF-8 those white space characters are single bytes that occur in no other
character, so ``bytes.split()`` and ``bytes.translate`` find words exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(text: str | None) -> bytes:
    """The text as UTF-8; a missing text is empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the engine's fast path."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def quoted(column: str) -> str:
    """The name of a column as a reference to it, also if it holds dots or back quotes."""
    return "`" + column.replace("`", "``") + "`"
