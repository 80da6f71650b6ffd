"""Lyndon groups and periodic runs of words, against brute force on small sequences."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from corpus_rows import odd_documents, sentence
from sheaf.llm.word_runs import collapse_runs, lyndon_groups, periodic_runs, run_digests


def longest_lyndon_word(seq, at):
    ends = range(at + 1, len(seq) + 1)
    return max(e - at for e in ends if all(seq[at:e] < seq[k:e] for k in range(at + 1, e)))


def test_lyndon_groups_name_the_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        seq = [rng.randint(0, 2) for _ in range(rng.randint(1, 14))]
        length, group = lyndon_groups(np.array(seq))
        assert length.tolist() == [longest_lyndon_word(seq, i) for i in range(len(seq))]
        words = [tuple(seq[i : i + n]) for i, n in enumerate(length)]
        assert all((group[i] == group[j]) == (words[i] == words[j]) for i in range(len(seq)) for j in range(i))


def all_runs(words):
    """Every maximal stretch for every period, without those that a shorter period explains."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            shorter = any(all(words[i] == words[i + r] for i in range(at, at + length - r)) for r in range(1, q))
            if length >= max(24, 3 * q) and not shorter:
                found.append((at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(rng):
    words = []
    while len(words) < rng.randint(20, 150):
        words += [rng.choice("abcd") for _ in range(rng.randint(1, 9))] * rng.randint(1, 12)
    return words


def test_runs_of_looping_texts():
    rng = random.Random(2)
    for _ in range(300):
        words = looping_words(rng)
        assert periodic_runs([w.encode() for w in words]) == all_runs(words)


def test_rows_and_digests(spark):
    rng = random.Random(3)
    loops = [" \n".join(looping_words(rng)) for _ in range(20)] + [sentence(rng, 70) + " " + "é 漢 " * 30]
    docs = odd_documents(spark)
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(loops)], "doc_id long, text string")
    docs = docs.unionByName(more, allowMissingColumns=True)
    want = []
    for row in docs.collect():
        words = (row.text or "").split()
        runs = all_runs(words) if len(words) < 1000 else []
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in repeated)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (lines, kept)]
        want.append((row.doc_id, len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2], *digests))
    assert sorted(map(tuple, run_digests(docs).collect()), key=str) == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).collect() == []
