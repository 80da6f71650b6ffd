"""Removing passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of LENGTH bytes that also starts anywhere else.

Ranking every position by growing prefixes, as a suffix array does, would move many times the
corpus. Instead, fingerprints of strings are grouped, and neighbouring strings are grouped
together, as one cell, for as long as their answer is the same:

- Equal strings choose equal places by any rule that looks at their own bytes alone.
  Each string is filed under its anchor: the place in its first half whose next bytes
  hash lowest. Neighbouring strings mostly share one.
- A cell's rank stands for the bytes that all its strings share. If it is unique, no
  string of the cell is repeated.
- If all cells of one rank agree on every byte that their strings cover, all are repeated.
- Cells that agree in part lie at the ends of passages. They are split and sorted again,
  down to single strings. Equal cells are split once, for all.

Ranks are 64-bit fingerprints of the bytes that a cell stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.id_filter import maybe_among
from sheaf.llm.shingles import Fingerprints
from sheaf.llm.words import utf8
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

LENGTH = 400
CELL_WIDTHS = (8, 1)  # string starts in a cell after each split
BLOCK = 1 << 16  # string starts handled at once, which bounds the arrays for long texts

# A text is known by its hash and size: equal texts have equal answers.
TEXT = ["text_hash", "n_bytes"]
CELL = ["anchor", "first", "last", "rank", "whole"]
CELLS = "text_hash long, n_bytes long, anchor long, first long, last long, rank long, whole long, weight long"


def anchored(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, first, last``: the string starts filed under each anchor.

    ``data`` holds at least ``length`` bytes, and ``length`` is at least 16. Of equal
    hashes the leftmost counts.
    """
    reach = length // 2 + 1
    places = len(data) - length + reach
    grams = np.ndarray((places,), "<u8", data, strides=(1,)) * np.uint64(0x9FB21C651E98DF25)
    lowest = ((grams ^ (grams >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000)
    lowest |= np.arange(places, dtype="uint64")
    width = 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = reach - width
    anchors = (np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) & np.uint64(0xFFFFFFFF)).astype("int64")
    changes = np.flatnonzero(anchors[1:] != anchors[:-1])
    first = np.concatenate([[0], changes + 1])
    return anchors[first], first, np.append(changes, len(anchors) - 1)


def first_cells(data: bytes, length: int) -> Iterator[list[np.ndarray]]:
    """The columns of CELL for all strings of a text, one cell per anchor."""
    for at in range(0, len(data) - length + 1, BLOCK):
        block = data[at : at + BLOCK + length - 1]
        names = Fingerprints(block)
        anchor, first, last = anchored(block, length)
        rank = names.of(anchor, anchor - length // 2 + length)
        yield [anchor + at, first + at, last + at, rank.view("int64"), names.of(first, last + length).view("int64")]


def split_cells(
    data: bytes, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, width: int, length: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """The columns of CELL after a split, and for each new cell which one it comes from.

    Cells are cut at fixed distances from their anchor, so equal strings meet again.
    """
    nearest, farthest = (anchor - last) // width, (anchor - first) // width
    counts = farthest - nearest + 1
    source = np.repeat(np.arange(len(anchor)), counts)
    place = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + nearest[source]
    newest = anchor[source] - place * width  # the last string start that belongs here in any text
    new_first, new_last = np.maximum(first[source], newest - width + 1), np.minimum(last[source], newest)
    names = Fingerprints(data)
    rank = names.of(newest, newest - width + 1 + length).view("int64")
    return source, [anchor[source], new_first, new_last, rank, names.of(new_first, new_last + length).view("int64")]


def anchor_cells(texts: DataFrame, length: int) -> DataFrame:
    """One cell per anchor of every text."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                [np.full(len(columns[0]), row), *columns]
                for row, text in enumerate(batch["text"])
                for columns in first_cells(utf8(text), length)
            ]
            if found:
                row, *columns = map(np.concatenate, zip(*found))
                yield batch[TEXT].iloc[row].assign(**dict(zip(CELL, columns)), weight=1)

    return texts.mapInPandas(cells, CELLS)


def smaller_cells(texts: DataFrame, cells: DataFrame, width: int, length: int) -> DataFrame:
    """``cells`` split to ``width`` string starts each."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, cell in enumerate(batch.itertuples(index=False)):
                source, columns = split_cells(utf8(cell.text), cell.anchor, cell.first, cell.last, width, length)
                found.append([np.full(len(source), row), *columns, cell.weight[source]])
            if found:
                row, *columns, weight = map(np.concatenate, zip(*found))
                yield batch[TEXT].iloc[row].assign(**dict(zip(CELL, columns)), weight=weight)

    of_text = cells.groupBy(TEXT).agg(F.collect_list(F.struct("anchor", "first", "last", "weight")).alias("cell"))
    return (
        texts.filter(maybe_among(texts["text_hash"], cells, "text_hash"))
        .join(of_text.select(*TEXT, "cell.anchor", "cell.first", "cell.last", "cell.weight"), TEXT)
        .mapInPandas(split, CELLS)
    )


def sort_out(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells whose strings are all repeated, and those to be split.

    Both steps pre-aggregate, so a passage that fills much of the corpus overloads no task.
    """
    cells = cut_lineage(cells, "cells")
    ranks = cells.groupBy("rank").agg(
        F.sum("weight").alias("found"), (F.min("whole") == F.max("whole")).alias("alike")
    )
    ranks = cut_lineage(ranks.filter("found > 1").select("rank", "alike"), "ranks")
    shared = cut_lineage(cells.filter(maybe_among(cells["rank"], ranks, "rank")).join(ranks, "rank"), "shared")
    mixed = shared.filter("not alike")
    shapes = mixed.groupBy("rank", "whole").agg(
        F.sum("weight").alias("found"), F.min(F.struct(*TEXT, "anchor", "first", "last")).alias("cell")
    )
    shapes = cut_lineage(shapes, "shapes")
    repeated = mixed.join(shapes.filter("found > 1").select("rank", "whole"), ["rank", "whole"])
    columns = [*TEXT, "first", "last"]
    return (
        shared.filter("alike").select(columns).unionByName(repeated.select(columns)),
        shapes.select("cell.*", F.least("found", F.lit(2)).alias("weight")),
    )


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """``text_hash, n_bytes, first, last``: runs of string starts that are repeated elsewhere."""
    repeated, mixed = sort_out(anchor_cells(texts, length))
    for width in CELL_WIDTHS:
        more, mixed = sort_out(smaller_cells(texts, mixed, width, length))
        repeated = repeated.unionByName(more)
    return repeated


def covered(first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes (``start``, exclusive ``stop``) of the strings that start in the given runs."""
    if not len(first):
        return np.empty(0, "int64"), np.empty(0, "int64")
    order = np.argsort(first, kind="stable")
    start, stop = first[order], np.maximum.accumulate(last[order] + length)
    new = np.append(True, start[1:] > stop[:-1])
    return start[new], stop[np.append(new[1:], True)]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without its repeated bytes.

    Returns ``doc_id, n_bytes, removed, kept``: maximal removed runs (``start``, exclusive
    ``stop``, in bytes of the UTF-8 text) and the remaining bytes, which may cut characters.
    A missing text is empty. Repeated rows repeat each other, whatever their ``doc_id``.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"))
    starts = cut_lineage(repeated_starts(texts.drop("doc_id"), length), "repeated").distinct()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for text, first, last in zip(batch["text"], batch["first"], batch["last"]):
                data = utf8(text)
                start, stop = covered(first, last, length)
                removed.append([{"start": a, "stop": b} for a, b in zip(start.tolist(), stop.tolist())])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(data)])))
            yield batch[["doc_id", "n_bytes"]].assign(doc_id=batch["doc_id"].astype("Int64"), removed=removed, kept=kept)

    result = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    of_text = starts.groupBy(TEXT).agg(F.collect_list(F.struct("first", "last")).alias("run"))
    touched = maybe_among(texts["text_hash"], starts, "text_hash")
    runs = [F.coalesce(F.col(f"run.{c}"), F.array().cast("array<long>")).alias(c) for c in ("first", "last")]
    checked = texts.filter(touched).join(of_text, TEXT, "left").select("doc_id", "n_bytes", "text", *runs)
    whole = texts.filter(~touched).select(
        "doc_id",
        "n_bytes",
        F.array().cast("array<struct<start: long, stop: long>>").alias("removed"),
        F.col("text").cast("binary").alias("kept"),
    )
    return checked.mapInPandas(cut, result).unionByName(whole)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as counts and a digest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.octet_length("kept").cast("long").alias("n_kept"),
    )
