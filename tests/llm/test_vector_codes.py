"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np

from sheaf.llm.vector_codes import CoverTree, compress, ranges

SCHEMA = "vec_id long, embedding array<float>, label int, code string, first_id long"


def test_cover_tree_assigns_like_full_comparison():
    rng = np.random.default_rng(1)
    for width, spread in ((1, 3), (4, 50), (32, 1000)):
        centres = rng.integers(-spread, spread, (9, width)) * 10
        points = centres[rng.integers(0, 9, 700)] + rng.integers(-spread, spread + 1, (700, width))
        book = np.vstack([centres[:5], centres[:2], points[:20]])  # repeated entries tie
        tree = CoverTree.build(points)
        starts, stops, entries = tree.nearest(book)
        got = np.empty(700, int)
        got[tree.order[ranges(starts, stops)]] = np.repeat(entries, stops - starts)
        assert (got == ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()
        assert len(starts) < 700  # some balls were assigned whole


def plain_codes(rows, parts, entries, rounds):
    sound = [(i, v, l) for i, v, l in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    cut = [[tuple(math.floor(256 * x) for x in v[p * 8 // parts : (p + 1) * 8 // parts]) for p in range(parts)] for _, v, _ in sound]
    first = {}
    for (i, _, _), pieces in zip(sound, cut):
        first[i] = min(first.get(i, pieces), pieces)
    start = sorted(first, key=lambda i: (i is None, i))[:entries]
    books = [[first[i][p] for i in start] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for pieces in cut:
                members[nearest(pieces[p], book)[1]].append(pieces[p])
            for k, held in members.items():
                book[k] = tuple(sum(column) // len(held) for column in zip(*held))
    found = [[nearest(piece, book) for piece, book in zip(pieces, books)] for pieces in cut]
    errors = [sum(d for d, _ in f) for f in found]
    of_label = Counter()
    for (_, _, label), error in zip(sound, errors):
        of_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join("%02x" % k for _, k in f), e, of_label[l], digest) for (i, _, l), f, e in zip(sound, found, errors)]


def test_codes_of_odd_rows(spark):
    rng = random.Random(5)
    rows = [(7 * i % 301, [rng.gauss(i % 4, 0.2) for _ in range(8)], i % 3 or None) for i in range(300)]
    rows += [rows[3], rows[3], (2, rows[9][1], 1), (None, rows[5][1], None)]  # repeated rows and keys
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [math.nan] * 8, 1), (903, [math.inf] + [0.0] * 7, 1), (904, [], 1), (905, [1.0] * 4, 1)]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows]
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    got = compress(vectors, parts=4, entries=10, rounds=2)
    assert Counter(map(tuple, got.collect())) == Counter(plain_codes(rows, 4, 10, 2))
    assert compress(vectors.limit(0)).collect() == []
