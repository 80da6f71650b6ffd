"""Compressing vectors to short codes: each part of a vector becomes its nearest codebook entry.

The codebooks are learned by Lloyd's rounds: assign every part to its nearest entry, then move
each entry to the mean of its parts. Blocks of vectors are put into cover trees once, one for
each part position: nested balls, each with half the radius of the one around it. If the
triangle inequality shows that a whole ball has the same nearest entry, all its parts are
assigned at once, and their sum is read from cumulative sums. Only balls near a border are
opened, down to comparing single parts. Components are integers, so every sum and every tie
is exact and the codes don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 24  # components beyond are set to this, so that squared distances fit in 64 bits
LEAF_POINTS = 16
MOST_BALLS = 64  # a ball that needs more smaller ones stays whole: its points are compared


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of the given half-open ranges in a row."""
    lengths = stops - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def squared_distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to all codebook entries."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ book.T) + (book**2).sum(axis=1)


class CoverTree:
    """Integer points in nested balls.

    ``order`` lists the points so that each ball holds a range of it, from ``start`` to
    ``stop``; ``child`` and ``last_child`` give the range of the balls inside a ball, empty for
    a leaf.
    """

    FIELDS = ("order", "points", "centre", "radius", "start", "stop", "child", "last_child")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)
        self.sums = np.zeros((len(self.points) + 1, self.points.shape[1]), "int64")
        np.cumsum(self.points, axis=0, out=self.sums[1:])

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        balls = [(points[0], 0, len(points))]
        radii, children = [], []
        for centre, start, stop in balls:  # grows while balls are split
            members = order[start:stop].copy()
            squares = ((points[members] - centre) ** 2).sum(axis=1)
            widest = squares.max()
            radii.append(np.sqrt(widest))
            inner = []
            if len(members) > LEAF_POINTS and widest:
                left, at = members, start
                while len(left) and len(inner) < MOST_BALLS:
                    near = 4 * squares <= widest
                    order[at : at + near.sum()] = left[near]
                    inner.append((centre, at, at := at + int(near.sum())))
                    left = left[~near]
                    if len(left):
                        centre = points[left[0]]
                        squares = ((points[left] - centre) ** 2).sum(axis=1)
                if len(left):
                    order[at:stop] = left
                    inner = []
            children.append((len(balls), len(balls) + len(inner)))
            balls += inner
        centres, starts, stops = zip(*balls)
        return cls(
            order=order,
            points=points[order],
            centre=np.array(centres),
            radius=np.array(radii),
            start=np.array(starts),
            stop=np.array(stops),
            child=np.array(children)[:, 0],
            last_child=np.array(children)[:, 1],
        )

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of ``order`` with their nearest entry: starts, stops, entries. Ties go to the lower entry."""
        found = []
        balls = np.zeros(1, "int64")
        while len(balls):
            squares = squared_distances(self.centre[balls], book)
            best = squares.argmin(axis=1)
            rows = np.arange(len(balls))
            nearest = np.sqrt(squares[rows, best])
            squares[rows, best] = np.iinfo("int64").max
            # A point is at most a radius away from the centre. The margin covers rounding.
            sure = (nearest + 2 * self.radius[balls]) * (1 + 1e-9) < np.sqrt(squares.min(axis=1))
            found.append((self.start[balls[sure]], self.stop[balls[sure]], best[sure]))
            balls = balls[~sure]
            leaf = self.child[balls] == self.last_child[balls]
            points = ranges(self.start[balls[leaf]], self.stop[balls[leaf]])
            found.append((points, points + 1, squared_distances(self.points[points], book).argmin(axis=1)))
            balls = ranges(self.child[balls[~leaf]], self.last_child[balls[~leaf]])
        return tuple(np.concatenate(column) for column in zip(*found))


def packed(trees: list[CoverTree]) -> bytes:
    held = io.BytesIO()
    np.savez(held, **{f"{i}_{field}": getattr(tree, field) for i, tree in enumerate(trees) for field in CoverTree.FIELDS})
    return held.getvalue()


def unpacked(data: bytes, parts: int) -> list[CoverTree]:
    with np.load(io.BytesIO(data)) as held:
        return [CoverTree(**{field: held[f"{i}_{field}"] for field in CoverTree.FIELDS}) for i in range(parts)]


def integers(vectors: np.ndarray) -> np.ndarray:
    """Whole components: the vectors times SCALE, rounded down."""
    return np.clip(np.floor(vectors.astype("float64") * SCALE), -LARGEST, LARGEST).astype("int64")


def tree_blocks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """``vec_id, label`` of each block of vectors as arrays, with its cover trees."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = integers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
            trees = [CoverTree.build(np.ascontiguousarray(part)) for part in np.split(whole, parts, axis=1)]
            held = [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(name)) for name in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*held, pa.array([packed(trees)], "binary")], ["vec_id", "label", "trees"])

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        build, f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees binary"
    )


def moved(books: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """The codebooks (part, entry, component) with each used entry at the mean of its parts, rounded down.

    Every block sends at most one sum for each entry and component.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("trees"):
                totals, counts = np.zeros_like(books), np.zeros_like(books)
                for part, tree in enumerate(unpacked(data.as_py(), len(books))):
                    starts, stops, entries = tree.nearest(books[part])
                    np.add.at(totals[part], entries, tree.sums[stops] - tree.sums[starts])
                    np.add.at(counts[part], entries, (stops - starts)[:, None])
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([at, counts.ravel()[at], totals.ravel()[at]], ["at", "n", "total"])

    sums = blocks.select("trees").mapInArrow(add_up, "at long, n long, total long").groupBy("at")
    books = books.copy()
    for row in sums.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():  # at most one per component
        books.flat[row.at] = row.total // row.n
    return books


def encoded(books: np.ndarray, blocks: DataFrame) -> DataFrame:
    """``vec_id, label, code, error`` of every vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch.column("trees")):
                trees = unpacked(data.as_py(), len(books))
                codes = np.empty((len(trees[0].order), len(books)), "uint8")
                errors = np.zeros(len(codes), "int64")
                for part, tree in enumerate(trees):
                    starts, stops, entries = tree.nearest(books[part])
                    entry = np.empty(len(codes), "int64")
                    entry[ranges(starts, stops)] = np.repeat(entries, stops - starts)
                    codes[tree.order, part] = entry
                    errors[tree.order] += ((tree.points - books[part][entry]) ** 2).sum(axis=1)
                digits, size = codes.tobytes().hex(), 2 * len(books)
                written = [digits[at : at + size] for at in range(0, len(digits), size)]
                held = [batch.column(name).slice(row, 1).flatten() for name in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*held, written, errors], ["vec_id", "label", "code", "error"])

    kinds = {name: kind[len("array<") : -1] for name, kind in blocks.dtypes}
    return blocks.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of the rows of ``vectors`` (``vec_id, embedding, label``), with their errors.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``: two hex digits for each part,
    the squared distance to what the code stands for, its sum over all rows with the same label
    (missing labels together), and a digest of the final codebooks.

    Vectors that are null or hold null or non-finite components are left out, and so are those
    that can't be cut like the first vector or not into ``parts`` equal parts. The codebooks start
    as the vectors with the smallest distinct ids (of vectors sharing one, the smallest); with
    fewer, they are smaller. Repeated rows get equal codes. An empty table gives no rows, other
    columns are ignored.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = vectors.select("vec_id", "embedding", "label").filter(
        sound & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    )
    smallest = kept.select(F.col("vec_id").alias("first_id")).distinct().orderBy(F.asc_nulls_last("first_id")).limit(entries)
    first = (
        kept.join(F.broadcast(smallest), F.col("vec_id").eqNullSafe(F.col("first_id")))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .orderBy(F.asc_nulls_last("vec_id"))
        .collect()
    )
    width = len(first[0].embedding) if first else parts
    start = [row.embedding for row in first if len(row.embedding) == width]
    books = np.stack(np.split(integers(np.array(start, "float64").reshape(-1, width)), parts, axis=1))
    blocks = cut_lineage(tree_blocks(kept.filter(F.size("embedding") == width), width, parts), "trees")
    for _ in range(rounds):
        books = moved(books, blocks)
    codes = cut_lineage(encoded(books, blocks), "codes")
    of_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings; see :func:`compress`."""
    return compress(read_table(spark, tables_dir, "embeddings"))
