"""Quality rules whose limits follow each language and source.

Fixed limits suit one kind of text. Here every document is measured once, the
measures of documents that pass the base rules go into mergeable quantile sketches
per (language, source), and each stratum's limits are read from its sketch: the
upper quartile plus a multiple of the spread. They are blended with those of the whole
language, whose weight fades as the stratum grows. The limits are joined back and applied.

A sketch counts values in steps of a fixed ratio. Counts merge in any order, so every run gives
the same limits, and quantiles are right to within one step.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.words import SPACES, utf8
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Measures with an adaptive upper limit, and the least distance of that limit from
# the upper quartile, so that a very even stratum doesn't reject small differences.
RATES = {
    "word_length": ("word_chars / n_words", 3.0),
    "symbol_rate": ("n_symbols / n_words", 0.1),
    "dup_line_rate": ("n_dup_lines / n_words", 0.02),
    "repeat_rate": ("n_repeat_words / n_words", 0.2),
}
SPREADS = 6.0
OWN_WEIGHT_ROWS = 200  # with this many documents a stratum's own limits count half
STEP = 1.01  # ratio between neighbouring steps of a sketch

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of one text."""
    data = utf8(text)
    words = data.split()
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(text) - spaces if data else 0
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in MEASURES.split(",")]
    for batch in batches:
        measured = pd.DataFrame([measure(t) for t in batch["text"]], columns=names, index=batch.index, dtype="int64")
        yield pd.concat([batch.drop(columns="text"), measured], axis=1)


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )


def sketched(measured: DataFrame) -> DataFrame:
    """``lang, source, rate, step, n``: how many documents have each rate at each step.

    A step stands for the values up to ``STEP`` to its power; step null is a rate of 0.
    """
    rates = F.array(
        *(F.struct(F.lit(name).alias("rate"), F.ceil(F.log(F.expr(f"nullif({rate}, 0)")) / math.log(STEP)).alias("step"))
          for name, (rate, _) in RATES.items())
    )
    return measured.select("lang", "source", F.inline(rates)).groupBy("lang", "source", "rate", "step").agg(F.count("*").alias("n"))


def upper_limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """``limit`` of each rate, and the ``rows`` behind it, for each value of ``keys``."""
    values = sketches.groupBy(*keys, "rate", "step").agg(F.sum("n").alias("n"))
    of_rate = Window.partitionBy(*keys, "rate")
    upto = F.sum("n").over(of_rate.orderBy(F.col("step").asc_nulls_first()))
    value = F.coalesce(F.pow(F.lit(STEP), F.col("step")), F.lit(0.0))
    placed = values.select(*keys, "rate", "n", upto.alias("upto"), F.sum("n").over(of_rate).alias("all"), value.alias("value"))
    middle, upper = (F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("value"))) for q in (0.5, 0.75))
    least = F.element_at(F.create_map(*(F.lit(x) for name, (_, least) in RATES.items() for x in (name, least))), F.col("rate"))
    found = placed.groupBy(*keys, "rate").agg(middle.alias("middle"), upper.alias("upper"), F.sum("n").alias("rows"))
    return found.select(*keys, "rate", "rows", (F.col("upper") + F.greatest(least, SPREADS * (F.col("upper") - F.col("middle")))).alias("limit"))


def stratum_limits(measured: DataFrame) -> DataFrame:
    """One row per (lang, source): the upper limit of each rate, from mergeable sketches."""
    sketches = cut_lineage(sketched(measured.filter(~base_failed())), "sketches")
    languages = upper_limits(sketches, ["lang"]).select(
        F.col("lang").alias("of_lang"), F.col("rate").alias("of_rate"), F.col("limit").alias("common")
    )
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("rate") == F.col("of_rate"))
    own = F.col("rows") / (F.col("rows") + OWN_WEIGHT_ROWS)
    blended = upper_limits(sketches, ["lang", "source"]).join(languages, same).withColumn(
        "limit", own * F.col("limit") + (1 - own) * F.col("common")
    )
    return blended.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
        *(F.max(F.when(F.col("rate") == name, F.col("limit"))).alias(f"{name}_limit") for name in RATES)
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``. A missing text has no words and fails the base rules. Missing
    languages and sources are strata of their own. Repeated rows are judged alike and count each. An
    empty table gives no rows. Other columns are ignored.
    """
    measured = cut_lineage(
        docs.select("doc_id", "lang", "source", "text").mapInPandas(
            _measure_batches, f"doc_id long, lang string, source string, {MEASURES}"
        ),
        "measures",
    )
    limits = cut_lineage(stratum_limits(measured), "limits")
    joined = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
        "left",
    )
    within = F.lit(True)
    for name, (rate, _) in RATES.items():
        within = within & (F.expr(rate) <= F.col(f"{name}_limit"))
    return joined.select(
        "doc_id",
        *[part.split()[0] for part in MEASURES.split(",")],
        base_failed().alias("base_failed"),
        F.when(base_failed(), False).otherwise(within).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents; see :func:`apply_rules`."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
