"""The whole corpus pipeline over the smallest tables."""

from collections import defaultdict

import corpus_pipeline
from sheaf.llm.packing import END_OF_DOCUMENT, SEQUENCE_TOKENS
from sheaf.sources.tables import read_table


def test_pipeline_packs_each_text_once_or_as_often_as_mixed(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    sequences, ends, kept = defaultdict(list), defaultdict(int), set()
    for r in corpus_pipeline.run(spark, sf001).collect():
        assert len(r.ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        ends[r.doc_id] += r.ids[-1] == END_OF_DOCUMENT
        kept.add(r.doc_id)
    assert kept and kept <= set(texts) and all(ends[i] >= 1 for i in kept)
    assert len({(texts[i] or "").lower() for i in kept}) == len(kept)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS
