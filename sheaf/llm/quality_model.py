"""A quality classifier learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: no text has to be labelled as bad. The model minimises the
non-negative unbiased risk (Kiryo et al., 2017): the loss of unlabelled texts taken as
bad, corrected by the share of good ones among them. That share, the class prior, is
estimated first, from how a rough model ranks good and unlabelled texts.

Every whole text is reduced to a few style measures; the model is logistic in these and
their products. Its weights are fitted on a bounded sample, the class prior on all unlabelled
texts, and each row is scored where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.batches import bound_batches
from sheaf.llm.words import SPACES, utf8
from sheaf.sources.tables import read_table

SAMPLE_ROWS = 20_000  # most good texts, and most unlabelled texts, that the fit reads
STEPS = 600
RATE = 0.05
DECAY = 1e-4

DIGITS = b"0123456789"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
STOPS = b".,;:?"
MARKS = b"#*$%&<>@^~=_+\\/{}[]"


def _share(data: bytes, chars: bytes) -> float:
    return 1 - len(data.translate(None, chars)) / max(1, len(data))


def style(text: str | None) -> list[float]:
    """Style measures of a text, each between 0 and about 1; an empty text has its own."""
    data = utf8(text)
    words = data.split()
    n = max(1, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    solid = len(data.translate(None, SPACES))
    return [
        float(not words),
        min(1.0, np.log1p(len(words)) / 8),
        min(1.0, solid / n / 20),
        _share(data, b"|") ** 0.5,
        _share(data, b"!") ** 0.5,
        _share(data, MARKS) ** 0.5,
        _share(data, STOPS) ** 0.5,
        _share(data, DIGITS) ** 0.5,
        _share(data, UPPER) ** 0.5,
        len(set(words)) / n,
        (sum(map(bytes.__eq__, words, words[1:])) / n) ** 0.5,
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, len(lines) / n) ** 0.5,
    ]


def expand(styles: np.ndarray) -> np.ndarray:
    """A constant, the measures, and all their products."""
    i, j = np.triu_indices(styles.shape[1])
    return np.hstack([np.ones((len(styles), 1)), styles, styles[:, i] * styles[:, j]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def minimise(good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the least non-negative unbiased logistic risk, by Adam on all rows.

    While the estimated risk of bad texts is negative, which is overfitting, a step goes
    the other way on that part. With prior 0 all mixed texts count as bad.
    """
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        on_good, on_mixed = sigmoid(good @ weights), sigmoid(mixed @ weights)
        bad_risk = -np.log1p(-on_mixed + 1e-12).mean() + prior * np.log1p(-on_good + 1e-12).mean()
        as_bad = mixed.T @ on_mixed / len(mixed) - prior * (good.T @ on_good) / len(good)
        as_good = (prior or 1.0) * (good.T @ (on_good - 1)) / len(good)
        slope = as_good + as_bad if bad_risk >= 0 else -as_bad
        slope = slope + DECAY * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def rough_cuts(good: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A good-against-mixed model, cuts of its score, and the share of good texts above each cut.

    One half of the rows fits the model, the other half of the good ones is ranked.
    """
    weights = minimise(good[::2], mixed[::2], 0.0)
    ranked = np.sort(good[1::2] @ weights)
    cuts = np.quantile(ranked, np.linspace(0.0, 0.9, 46))
    return weights, cuts, 1 - np.searchsorted(ranked, cuts) / len(ranked)


def estimate_prior(of_good: np.ndarray, of_mixed: np.ndarray, n_good: int, n_mixed: int) -> float:
    """Share of good texts among mixed ones, from both shares above the cuts of a rough model's score.

    Among the texts that it ranks highest, nearly all mixed ones are good, so there the two
    shares' ratio is the prior; the smallest ratio over all cuts, with an allowance for few
    rows, is the best bound.
    """
    allowance = np.sqrt(1 / n_good) + np.sqrt(1 / n_mixed)
    best = int(np.argmin((of_mixed + allowance) / of_good))
    return float(np.clip(of_mixed[best] / of_good[best], 0.05, 0.98))


def cuts_reached(texts: DataFrame, weights: np.ndarray, cuts: np.ndarray) -> DataFrame:
    """``doc_id, reached`` of every row of ``texts``: how many of the ascending ``cuts`` its score is at least."""

    @F.pandas_udf("int")
    def reached(texts: pd.Series) -> pd.Series:
        styles = np.array([style(t) for t in texts], float).reshape(len(texts), -1)
        return pd.Series(np.searchsorted(cuts, expand(styles) @ weights, side="right") if len(texts) else [], dtype="int32")

    # Called nondeterministic, or Spark would run a later join first and shuffle the texts for it.
    return texts.select("doc_id", reached.asNondeterministic()("text").alias("reached"))


def shares_above(texts: DataFrame, labels: DataFrame, weights: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, int]:
    """The share of ``texts`` without a row in ``labels`` whose score is at least each cut, and their number."""
    unlabelled = cuts_reached(texts, weights, cuts).join(labels.select("doc_id"), "doc_id", "left_anti")
    n = np.zeros(len(cuts) + 1, "int64")
    for row in unlabelled.groupBy("reached").agg(F.count("*").alias("n")).collect():
        n[row.reached] = row.n
    total = max(1, int(n.sum()))
    return n[::-1].cumsum()[::-1][1:] / total, total


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def _styles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"good": batch["good"], "style": [style(t) for t in batch["text"]]})


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the model on at most ``sample_rows`` good and ``sample_rows`` unlabelled documents.

    The share of good ones among the unlabelled is estimated from all of these outside the held-out
    third. With fewer than two texts on either side nothing can be learned: all score 0.5.

    Good ones have ``labels.quality`` 1; documents without a row in ``labels`` are unlabelled.
    Both are drawn by a hash of ``doc_id``, outside the held-out third.
    """

    bound_batches(docs.sparkSession)

    def drawn(ids: DataFrame) -> DataFrame:
        ids = ids.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct()
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    good = drawn(labels.filter("quality = 1").select("doc_id")).withColumn("good", F.lit(True))
    mixed = drawn(docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti"))
    sample = good.unionByName(mixed.withColumn("good", F.lit(False)))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("good", "text")
        .mapInPandas(_styles, "good boolean, style array<double>")
        .toPandas()
    )
    styles = np.array(rows["style"].tolist(), float).reshape(len(rows), len(style(None)))
    is_good = rows["good"].to_numpy(bool)
    order = np.lexsort(styles.T)  # the order of arrival must not change the fit
    mixing = np.random.default_rng(7).permutation(len(order))
    styles, is_good = styles[order][mixing], is_good[order][mixing]
    good, mixed = expand(styles[is_good]), expand(styles[~is_good])
    if min(len(good), len(mixed)) < 2:
        return np.zeros(good.shape[1])
    weights, cuts, of_good = rough_cuts(good, mixed)
    of_mixed, n_mixed = shares_above(docs.filter(~held_out(F.col("doc_id"))), labels, weights, cuts)
    return minimise(good, mixed, estimate_prior(of_good, of_mixed, len(good) // 2, n_mixed))


def scorer(weights: np.ndarray):
    """A column function: the score of a text, from 0 (bad) to 1 (good)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        styles = np.array([style(t) for t in texts], float).reshape(len(texts), -1)
        return pd.Series(sigmoid(expand(styles) @ weights) if len(texts) else [], dtype="float64")

    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Missing and empty texts are scored like any other style. Only the text enters a score.
    """
    score = scorer(learn(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model takes as good, columns unchanged.

    Missing and empty texts are judged like any other style, repeated rows alike. An empty table
    stays empty.
    """
    return docs.filter(scorer(learn(docs, labels))(docs["text"]) >= 0.5)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; see :func:`score_documents`."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
