"""Exact copies, near copies and repeated passages, against brute force on small tables."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from corpus_rows import documents, odd_documents, sentence
from sheaf.llm.exact_dedup import copy_groups, drop_copies
from sheaf.llm.near_dedup import drop_near_duplicates, near_duplicates
from sheaf.llm.repeated_text import remove_repeats

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def id_key(doc_id):
    return -1 if doc_id is None else doc_id


def test_exact_copies(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        best = max(ids, key=id_key)
        want.update((i, best, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = copy_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted({r.text_sha256 for r in got})
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=id_key) == sorted((max(g, key=id_key) for g in groups.values()), key=id_key)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    size = min(size, len(words))
    return frozenset(zip(*[words[i:] for i in range(size)])) if size else frozenset()


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies(spark, size):
    docs = odd_documents(spark)
    rows = [(r.doc_id, shingles(r.text, size)) for r in docs.collect()]
    root = {i: i for i, _ in rows if i is not None}
    for _ in rows:  # smallest ids spread until nothing changes
        for a, one in rows:
            for b, other in rows:
                if None not in (a, b) and one and other and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    want = Counter((i, len(s), root.get(i)) for i, s in rows)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, size).collect()) == want
    kept = {r.doc_id for r in drop_near_duplicates(docs, size).collect()}
    assert kept == {i for i, _ in rows if i is None or root[i] == i}


def test_near_copies_that_share_a_passage_with_everything(spark):
    rng = random.Random(5)
    passage = sentence(rng, 900)
    texts = []
    for _ in range(60):  # the two texts of a pair overlap by 0.84, others by 0.74
        own = sentence(rng, 70)
        texts += [f"{passage} {own} {sentence(rng, 90)}" for _ in range(2)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {10 + i: 10 + i - i % 2 for i in range(120)}


def test_few_near_copies_in_a_large_family_with_one_template(spark):
    rng = random.Random(11)
    template = sentence(rng, 1000)
    texts = [f"{template} {sentence(rng, 136)}" for _ in range(560)]
    for _ in range(20):  # the two texts of a pair overlap by 0.81, others by 0.79
        own = sentence(rng, 20)
        texts += [f"{template} {own} {sentence(rng, 116)}" for _ in range(2)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {10 + i: 10 + i - (i % 2 if i >= 560 else 0) for i in range(600)}


def without_repeats(texts, length):
    strings = Counter(t[p : p + length] for t in texts for p in range(len(t) - length + 1))
    for text in texts:
        gone = set()
        for p in range(len(text) - length + 1):
            if strings[text[p : p + length]] > 1:
                gone.update(range(p, p + length))
        yield bytes(c for p, c in enumerate(text) if p not in gone), len(gone)


@pytest.mark.parametrize("length", [24, 100])
def test_repeated_passages(spark, length):
    docs = odd_documents(spark).filter("text is null or length(text) < 5000")
    rows = docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, *out) for r, out in zip(rows, without_repeats([(r.text or "").encode() for r in rows], length)))
    got = remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s.stop - s.start for s in r.removed)) for r in got) == want


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    for result in (copy_groups(none), drop_copies(none), near_duplicates(none), drop_near_duplicates(none), remove_repeats(none)):
        assert result.count() == 0
