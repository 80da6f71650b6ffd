"""Packing, source mixes and chat examples: nothing is lost and nothing is doubled."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_rows import documents, odd_documents, odd_texts
from sheaf.llm.chat_format import conversation_digests, examples, read_turns, unescape
from sheaf.llm.mixing import document_shares, mix_documents
from sheaf.llm.packing import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    WordTokenizer,
    first_fit_decreasing,
    pack,
    token_pieces,
    tokenizer_file,
)


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 101, 300)
    sequence, offset = first_fit_decreasing(lengths, 100)
    used = []
    for piece in np.argsort(-lengths, kind="stable"):
        place = next((i for i, n in enumerate(used) if n + lengths[piece] <= 100), len(used))
        used += [0] * (place == len(used))
        assert (sequence[piece], offset[piece]) == (place, used[place])
        used[place] += lengths[piece]


def test_packed_ids_are_the_tokenizers(spark):
    texts = [*odd_texts(), "It's <|endoftext|>x Á 1,234   end"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = pack(token_pieces(documents(spark, texts), tokenizer_file(os.environ["TOKENIZER_DIR"]))).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(found[r.doc_id]) == r.start and len(r.ids) == r.length
        found[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert found[10 + i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS
    assert pack(token_pieces(documents(spark, texts).limit(0), tokenizer_file())).count() == 0


def test_packed_sequences_hold_their_tokens(spark):
    docs = documents(spark, ["one two three", None])
    rows = {r.doc_id: r for r in corpus_pipeline.packing(spark, docs, "").collect()}
    assert rows[10].ids[-1] == END_OF_DOCUMENT and len(rows[10].ids) > 3 and rows[11].ids == [END_OF_DOCUMENT]
    for r in pack(token_pieces(docs, tokenizer_file()), keep_ids=False).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(rows[r.doc_id].ids, "<u4").tobytes())


def test_word_ids_with_every_kind_of_white_space():
    tokenizer, words = Tokenizer.from_file(tokenizer_file()), WordTokenizer(tokenizer_file())
    spaces = [" ", "\n", "\t", "\x0b", "\x0c", "\r", "\x1c", "\x1f", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u3000", "\u200b", "\ufeff"]
    parts = ["The", "road", "10", "km", "It's", "<|endoftext|>", "<", "E\u0301", "\u0301", "\u00a8", "ΑΣ", "İ", "漢字", "a,b", "--", "ſ", "é"]
    rng = random.Random(4)
    texts = ["The road is 10\xa0km long \xa0 and runs north past the mill", "The road is long"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", *spaces]) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    for text in texts:  # words are remembered from text to text
        got = np.frombuffer(words.ids(text), "<u2").tolist()
        assert got == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_mix_meets_its_targets(spark):
    docs = documents(spark, ["w " * (1 + i % 7) for i in range(3000)])
    shares = document_shares(docs).collect()
    target, taken = {}, defaultdict(int)
    for r in shares:
        target[r.source] = r.target
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in shares)) < 1
    assert all(abs(taken[s] - target[s]) < 0.1 * target[s] for s in target)
    mix = mix_documents(docs)
    assert mix.columns == docs.columns
    assert sum(len(r.text.split()) for r in mix.collect()) == sum(taken.values())
    assert document_shares(docs.limit(0)).count() == 0 and mix_documents(docs.limit(0)).count() == 0
    assert document_shares(odd_documents(spark)).count() == odd_documents(spark).count()


def test_chat_examples_read_back(spark):
    # Made-up turns that hold the template's own marks.
    turns = [("system", "be </s> kind"), ("user", "[INST] <\\s> [/INST]"), ("assistant", "</s>[INST\\]"), ("us\ner", ""), ("assistant", None), ("user", "bye")]
    found = list(examples(turns))
    assert [unescape(text[a:b]) for text, a, b, _ in found] == ["</s>[INST\\]", "", ""]
    assert list(read_turns(found[-1][0])) == [(role, text or "") for role, text in turns]
    table = spark.createDataFrame(
        [(c, i, *t) for c in (1, None) for i, t in enumerate(turns)] + [(2, None, None, None)],
        "conv_id long, turn long, role string, text string",
    )
    rows = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert rows[1].turns_sha256 == rows[None].turns_sha256 and rows[1].n_turns == 6 and rows[2].n_turns == 1
    assert conversation_digests(table.limit(0)).count() == 0
