"""Near-duplicate documents by MinHash, confirmed on the full texts.

Texts are compared as sets of word shingles; two documents are linked if their sets'
overlap is at least SIMILARITY of their union.

- One permutation hashing: each shingle is hashed once and falls into one of BINS bins; a
  bin keeps its smallest hash. An empty bin takes over the value of another one, chosen at
  random for each bin but alike for all texts (optimal densification).
- Bands of ROWS bins are bucket keys. Similar texts share a bucket with near certainty.
- In each bucket every member is paired with one centre only, so the pairs grow with the
  members, not with their square. The centre comes first in one random order of all texts, so
  the buckets of a family of texts mostly share theirs.
- Texts with equal sets are merged first, and each pair is confirmed on the full sets.
- Where many texts share a long passage, the centre may be similar to neither of two
  similar texts. What the centres leave apart is therefore settled exactly: two similar
  texts always share one of their rarest shingles (a prefix filter). One text speaks for each
  group that shares a shingle, as long as that joins groups; then all texts of groups that are
  still apart are compared. No similar pair stays apart by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.batches import bound_batches
from sheaf.llm.components import connected_components
from sheaf.llm.id_filter import maybe_among
from sheaf.llm.shingles import lower_words, mix, n_common, word_shingles
from sheaf.llm.words import quoted
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
BANDS, ROWS = 44, 6
BINS = BANDS * ROWS
SHARED_BUCKETS = 2  # fewer are mostly chance; such pairs are left to the exact search
BIT_LONGS = 32  # a power of two
COMMON_SHINGLES = 1 << 18  # shingles whose frequency is known when others are ranked


@lru_cache(maxsize=1)
def donor_order() -> np.ndarray:
    """For each bin all bins in a random order; an empty bin takes the value of the first filled one."""
    cells = np.arange(1, BINS * BINS + 1, dtype="uint64").reshape(BINS, BINS)
    return np.argsort(mix(cells * np.uint64(0xD1B54A32D192ED03)), axis=1)


def donors(filled: np.ndarray, empty: np.ndarray, among: int) -> np.ndarray:
    """The bin that each ``empty`` one takes its value from; only the first ``among`` are tried at first."""
    order = donor_order()[empty, :among]
    found = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
    missed = ~filled[found]
    if missed.any():
        found[missed] = donors(filled, empty[missed], BINS)
    return found


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band for a sorted, non-empty set of shingle hashes."""
    bins = (((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype("int64")
    every = np.arange(BINS)
    first = np.minimum(np.searchsorted(bins, every), len(bins) - 1)
    sketch = shingles[first]
    filled = bins[first] == every
    empty = np.flatnonzero(~filled)
    if len(empty):
        sketch[empty] = sketch[donors(filled, empty, 16)]
    place = np.arange(1, ROWS + 1, dtype="uint64") * np.uint64(2) + np.uint64(1)
    bands = mix((mix(sketch).reshape(BANDS, ROWS) * place).sum(axis=1, dtype="uint64"))
    return mix(bands + np.arange(BANDS, dtype="uint64")).view("int64")


def set_bits(shingles: np.ndarray) -> np.ndarray:
    """BIT_LONGS long words in which each shingle sets one bit."""
    bits = np.zeros(BIT_LONGS * 64, "bool")
    bits[(shingles & np.uint64(BIT_LONGS * 64 - 1)).astype("int64")] = True
    return np.packbits(bits).view("int64")


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, buckets`` of every row; null digest for texts without words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = word_shingles(lower_words(text), shingle_words)
                rows.append((doc_id, len(found), set_digest(found), bucket_keys(found)) if len(found) else (doc_id, 0, None, None))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "buckets"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, digest binary, buckets array<long>"
    )


def star_pairs(texts: DataFrame) -> DataFrame:
    """Candidate pairs ``a < b`` from ``doc_id, buckets``: each bucket's centre with its members."""
    members = texts.select("doc_id", F.explode("buckets").alias("bucket"))
    centres = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre"))
        .filter("n > 1")
        .select("bucket", "centre")
    )
    return (
        members.join(centres, "bucket")
        .filter("doc_id != centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )


def likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts share at least SHARED_BUCKETS buckets."""
    of_a = texts.select(F.col("doc_id").alias("a"), F.col("buckets").alias("buckets_a"))
    of_b = texts.select(F.col("doc_id").alias("b"), F.col("buckets").alias("buckets_b"))
    shared = F.size(F.array_intersect("buckets_a", "buckets_b"))
    return pairs.join(of_a, "a").join(of_b, "b").filter(shared >= SHARED_BUCKETS).select("a", "b").distinct()


def common_shingles(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """The most frequent shingles of ``docs``, the most frequent last.

    They only make the exact search cheaper: its result is the same for any ranking.
    """

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [word_shingles(lower_words(text), shingle_words) for text in batch["text"]]
            shingles, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, "uint64"),) * 2
            yield pd.DataFrame({"shingle": shingles[n > 2].view("int64"), "n": n[n > 2].astype("int64")})

    counts = docs.select("text").mapInPandas(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()
    return most["shingle"].to_numpy("int64").view("uint64")[::-1]


def rarest_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, size, rarest, bits`` of every text: of its ``size`` shingles the rarest, in rank order, and :func:`set_bits`.

    A similar text shares at least SIMILARITY percent of them, so the first shared one is
    never further back than the rest.
    """
    common = common_shingles(docs, shingle_words)
    order = np.argsort(common)
    held = docs.sparkSession.sparkContext.broadcast((common[order], order + 1))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ranks = held.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = word_shingles(lower_words(text), shingle_words)
                rank = np.zeros(len(found), "int64")
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    rank = np.where(known[at] == found, ranks[at], 0)
                kept = len(found) * (100 - SIMILARITY) // 100 + 1
                rarest = found[np.argsort(rank, kind="stable")[:kept]].view("int64")
                rows.append((doc_id, len(found), rarest, set_bits(found)))
            yield pd.DataFrame(rows, columns=["id", "size", "rarest", "bits"])

    return docs.select("doc_id", "text").mapInPandas(first, "id long, size long, rarest array<long>, bits array<long>")


def with_rarest(grouped: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, root, size, rarest, bits`` of the texts in ``grouped`` (``doc_id, root``)."""
    rarest = rarest_shingles(docs.filter(maybe_among(docs["doc_id"], grouped, "doc_id")), shingle_words)
    return grouped.join(rarest, F.col("doc_id") == F.col("id")).select("doc_id", "root", "size", "rarest", "bits")


def rare_members(rare: DataFrame) -> DataFrame:
    """``doc_id, root, size, place, shingle``: texts that share one of their rarest shingles across groups."""
    members = rare.select("doc_id", "root", "size", F.posexplode("rarest").alias("place", "shingle"))
    # The smaller text of a pair has the shared shingle in its first ninth, at SIMILARITY 80.
    early = (100 + SIMILARITY) * (F.col("size") - F.col("place")) >= 2 * SIMILARITY * F.col("size")
    shared = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max(early).alias("early"))
    return members.join(shared.filter("low != high and early").select("shingle"), "shingle")


def may_be_similar(one: str, other: str) -> Column:
    """Whether two texts can still share enough if a shingle at ``place`` is the first that they share.

    The arguments stand before the names of each text's columns ``size`` and ``place``.
    """
    enough = SIMILARITY * (F.col(f"{one}size") + F.col(f"{other}size"))
    return ((100 + SIMILARITY) * (F.col(f"{one}size") - F.col(f"{one}place")) >= enough) & (
        (100 + SIMILARITY) * (F.col(f"{other}size") - F.col(f"{other}place")) >= enough
    )


def group_pairs(members: DataFrame) -> DataFrame:
    """At most one pair ``a < b`` for each shingle and group that has it: its first text with that of the first group.

    Texts come in one random order, so the same ones speak for a group under most shingles. Pairs
    that can't be similar are left out, as in :func:`rare_pairs`.
    """
    first = F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id", "size", "place")).alias("first")
    groups = members.groupBy("shingle", "root").agg(first)
    centres = groups.groupBy("shingle").agg(F.min("first").alias("centre"))
    return (
        groups.join(centres, "shingle")
        .filter("first.doc_id != centre.doc_id")
        .filter(may_be_similar("first.", "centre."))
        .select(F.least("first.doc_id", "centre.doc_id").alias("a"), F.greatest("first.doc_id", "centre.doc_id").alias("b"))
        .distinct()
    )


def rare_pairs(members: DataFrame) -> DataFrame:
    """All pairs ``a < b`` of texts with different ``root`` that may be similar.

    If the first shared shingle is at place i of one text and j of another, they share at
    most ``size - i`` and ``size - j``; pairs for which that is too little are left out.
    """
    main = members.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min_by("root", F.xxhash64("doc_id", "shingle")).alias("main")
    )
    held = cut_lineage(members.join(main.filter("low != high").select("shingle", "main"), "shingle"), "shared")
    # One text of each pair is outside the group that a random member belongs to.
    one = held.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "root", "size", "place")))
    other = held.filter("root != main").drop("main")
    return (
        one.join(other, "shingle")
        .filter("root != other_root")
        .filter(may_be_similar("", "other_"))
        .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
        .distinct()
    )


def with_enough_bits(pairs: DataFrame, rare: DataFrame) -> DataFrame:
    """The pairs that may still be similar by the bits of their sets.

    Each bit that only one text has set stands for at least one shingle that the other lacks. This
    rules out most texts that merely share a passage, without reading them.
    """
    of_a = rare.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("bits").alias("bits_a"))
    of_b = rare.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("bits").alias("bits_b"))

    def most_common(size: str, bits: str, others: str) -> Column:
        own = F.zip_with(bits, others, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.col(size) - F.aggregate(own, F.lit(0), lambda total, n: total + n)

    common = F.least(most_common("size_a", "bits_a", "bits_b"), most_common("size_b", "bits_b", "bits_a"))
    enough = (100 + SIMILARITY) * common >= SIMILARITY * (F.col("size_a") + F.col("size_b"))
    return pairs.join(of_a, "a").join(of_b, "b").filter(enough).select("a", "b").distinct()


def with_roots(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """``texts`` with the ``root`` that ``roots`` (``id, root``) gives them, by default themselves."""
    return texts.join(roots, F.col("doc_id") == F.col("id"), "left").select(*texts.columns, F.coalesce("root", "doc_id").alias("root"))


def similar_texts(texts: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Links ``a, b`` that join all similar texts of ``texts`` (``doc_id, buckets``) into groups.

    Centres join most texts cheaply; the exact search then compares what is still apart.
    """
    tried = cut_lineage(likely(star_pairs(texts), texts), "pairs")
    roots = connected_components(cut_lineage(confirmed(tried, docs, shingle_words), "similar"))
    grouped = cut_lineage(with_roots(texts.select("doc_id"), roots), "grouped")
    rare = cut_lineage(with_rarest(grouped, docs, shingle_words), "rarest")
    members = cut_lineage(rare_members(rare), "members")
    while True:
        pairs = cut_lineage(with_enough_bits(group_pairs(members).join(tried, ["a", "b"], "left_anti"), rare), "pairs")
        found = cut_lineage(confirmed(pairs, docs, shingle_words), "similar")
        tried = tried.unionByName(pairs)
        if found.isEmpty():
            break
        roots = connected_components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(found))
        members = cut_lineage(with_roots(members.drop("root"), roots), "members")
    pairs = cut_lineage(with_enough_bits(rare_pairs(members).join(tried, ["a", "b"], "left_anti"), rare), "pairs")
    found = cut_lineage(confirmed(pairs, docs, shingle_words), "similar")
    return roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(found)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    Texts outside all pairs are mostly left out before the shuffle.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}

        def shingles(doc_id: int, text: str) -> np.ndarray:
            if doc_id not in known:
                if len(known) > 64:
                    known.clear()
                known[doc_id] = word_shingles(lower_words(text), shingle_words)
            return known[doc_id]

        for batch in batches:
            keep = []
            for a, text_a, b, text_b in zip(batch["a"], batch["text_a"], batch["b"], batch["text_b"]):
                one, other = word_shingles(lower_words(text_b), shingle_words), shingles(a, text_a)
                common = n_common(one, other)
                keep.append(100 * common >= SIMILARITY * (len(one) + len(other) - common))
            yield batch.loc[keep, ["a", "b"]]

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = docs.select("doc_id", "text").filter(maybe_among(docs["doc_id"], ids, "id"))
    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "text_a", "b", "text_b")
        .mapInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), its group of near-duplicates.

    Returns ``doc_id, n_shingles, component_id, kept``: the smallest ``doc_id`` reachable over
    links, and whether the row is that document. Texts without words and rows without
    ``doc_id`` are linked with nothing. Rows repeated under one ``doc_id`` count as one
    document.
    """
    bound_batches(docs.sparkSession)
    rows = cut_lineage(sketches(docs, shingle_words), "sketches")
    with_id = rows.filter("doc_id is not null and digest is not null")
    # Equal sets: one text stands for all of them.
    first = with_id.groupBy("digest").agg(F.min_by(F.struct("doc_id", "buckets"), "doc_id").alias("text"))
    texts = cut_lineage(first.select("digest", "text.*"), "texts")
    similar = similar_texts(texts.select("doc_id", "buckets"), docs, shingle_words)
    equal = with_id.select("digest", "doc_id").join(
        texts.select("digest", F.col("doc_id").alias("b")), "digest"
    )
    roots = connected_components(similar.unionByName(equal.select(F.col("doc_id").alias("a"), "b").filter("a != b")))
    return rows.join(roots, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged.

    The smallest ``doc_id`` of a group stays. Texts without words, missing ones and rows without
    ``doc_id`` all stay, and so do rows repeated under the ``doc_id`` that stays. An empty table
    stays empty.
    """
    groups = near_duplicates(docs, shingle_words)
    dropped = cut_lineage(groups.filter("not kept").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    packed = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("doc"))
    return packed.join(dropped, F.col("doc.doc_id") == F.col("dropped_id"), "left_anti").select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
