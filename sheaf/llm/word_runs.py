"""Periodic runs of words, and texts with each run reduced to its first period.

A run is a stretch of words with period q (words q apart are equal) that is at least
FEWEST_WORDS and FEWEST_PERIODS periods long and can't be extended. Loops of generated text
and logs look like this.

Every run repeats a word sequence that is a Lyndon word, smaller than all its proper
suffixes, under the usual order of words or under the inverse one. The first phase of
Baier's suffix sorter groups positions by the longest Lyndon word starting there, so one
pass under each order names every possible root; a root followed by itself is then
extended to both sides as far as the words agree. All steps are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.shingles import mix
from sheaf.llm.words import utf8

FEWEST_WORDS = 24
FEWEST_PERIODS = 3
# Every stretch of this many words inside a run occurs in it twice, whatever its period.
SEED_WORDS = 9

Run = tuple[int, int, int]  # start, length, period


def lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the length of the longest Lyndon word starting there, and its group.

    Positions are in one group exactly if their words are equal. Groups are kept as ranges of
    ``order``, from the smallest to the largest word, and named by where their range starts.
    Taken from the largest down, each group lengthens the words that end where its own begin:
    these move to the upper end of their group, more repeats further up.
    """
    n = len(ranks)
    sorted_at = np.argsort(ranks, kind="stable")
    order = sorted_at.tolist()
    place = np.empty(n, "int64")
    place[sorted_at] = np.arange(n)
    group = np.searchsorted(ranks[sorted_at], ranks).tolist()
    place = place.tolist()
    size = np.bincount(group, minlength=n).tolist()
    length, before = [1] * n, [-1] * n
    top = n
    while top:
        low = group[order[top - 1]]
        members = order[low:top]
        members.sort()
        step = length[members[0]]
        repeats: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                repeats[j] = repeats.get(j, 0) + 1
        by_count: dict[int, list[int]] = {}
        for j, count in repeats.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for j in by_count[count]:
                old = group[j]
                taken = moved[old] = moved.get(old, 0) + 1
                at, end = place[j], old + size[old] - taken
                other = order[end]
                order[at], order[end] = other, j
                place[other], place[j] = at, end
                length[j] += count * step
            for old, taken in moved.items():
                size[old] -= taken
                new = old + size[old]
                size[new] = taken
                for at in range(new, new + taken):
                    group[order[at]] = new
        top = low
    return np.array(length), np.array(group)


def agreeing(words: np.ndarray, start: int, period: int, step: int) -> int:
    """How many words from ``start`` on, going by ``step``, equal those ``period`` later."""
    count, window = 0, 16
    while True:
        if step > 0:
            later = words[start + count + period : start + count + period + window]
            here = words[start + count : start + count + len(later)]
        else:
            stop = start - count + 1
            here = words[max(0, stop - window) : stop][::-1]
            later = words[max(0, stop - window) + period : stop + period][::-1]
        differ = here != later
        if differ.any():
            return count + int(differ.argmax())
        count += len(here)
        if len(here) < window:
            return count
        window *= 2


def runs_of(ranks: np.ndarray) -> set[Run]:
    """All long enough runs of a sequence of numbers."""
    found: set[Run] = set()
    n = len(ranks)
    for order in (ranks, -ranks):
        length, group = lyndon_groups(order)
        at = np.arange(n)
        follower = np.minimum(at + length, n - 1)
        repeated = (at + length < n) & (group[follower] == group)
        earlier = at - length
        first = (earlier < 0) | (group[np.maximum(earlier, 0)] != group)
        for i in np.flatnonzero(repeated & first).tolist():
            period = int(length[i])
            back = agreeing(ranks, i - 1, period, -1) if i else 0
            whole = back + agreeing(ranks, i, period, 1) + period
            if whole >= max(FEWEST_WORDS, FEWEST_PERIODS * period):
                found.add((i - back, whole, period))
    return found


def repeated_stretches(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of words that could hold a run.

    All SEED_WORDS neighbours in a run occur again in it, so words whose neighbours are unique
    in the text lie in no run. That settles most texts without sorting them.
    """
    if len(words) < FEWEST_WORDS:
        return
    single = mix(np.fromiter(map(hash, words), "int64", len(words)).view("uint64"))
    seeds = single
    for width in (1, 2, 4):
        seeds = mix(seeds[:-width] * np.uint64(3) + seeds[width:])
    seeds = mix(seeds[:-1] * np.uint64(3) + single[SEED_WORDS - 1 :])
    order = np.argsort(seeds, kind="stable")
    same = seeds[order[1:]] == seeds[order[:-1]]
    again = np.zeros(len(seeds) + 2, "int8")
    again[order[1:][same] + 1] = 1
    again[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(again))
    for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if stop - start + SEED_WORDS - 1 >= FEWEST_WORDS:
            yield start, stop + SEED_WORDS - 1


def periodic_runs(words: list[bytes]) -> list[Run]:
    """All runs of the text's words by start, then period."""
    found: set[Run] = set()
    for start, stop in repeated_stretches(words):
        stretch = words[start:stop]
        number = {word: i for i, word in enumerate(dict.fromkeys(stretch))}
        ranks = np.fromiter(map(number.__getitem__, stretch), "int64", len(stretch))
        found.update((start + s, length, period) for s, length, period in runs_of(ranks))
    return sorted(found, key=lambda run: (run[0], run[2]))


def best_run(runs: list[Run]) -> Run | None:
    """The run with the most periods, exactly; of equal ones the first, then the shortest period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that every run they lie in has in its first period."""
    dropped = np.zeros(len(words) + 1, "int64")
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()] if runs else words


RUN = "struct<start: long, length: long, period: long>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row of ``docs`` (``doc_id``, ``text``) and its text without repeats.

    Returns ``doc_id, runs, best, collapsed``: all runs by start, then period; the one with the
    most periods (null without runs); the kept words joined by one space. Missing, empty and
    short texts have no runs. Rows are independent, so repeated rows give repeated results and
    an empty table gives none. Other columns are ignored.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def as_row(run: Run | None) -> dict[str, int] | None:
            return run and dict(zip(("start", "length", "period"), run))

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = utf8(text).split()
                runs = periodic_runs(words)
                kept = b" ".join(without_repeats(words, runs)).decode("utf-8")
                rows.append((doc_id, [as_row(run) for run in runs], as_row(best_run(runs)), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "runs", "best", "collapsed"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        collapse, f"doc_id long, runs array<{RUN}>, best {RUN}, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """:func:`collapse_runs` in numbers: how many runs, the best one, and digests of runs and kept words.

    ``exponent_milli`` is the best run's length in thousandths of its period; ``runs_sha256``
    digests a line ``start,length,period`` for each run.
    """
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
