import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldledger.llm import corpus
from fieldledger.llm.words import Words, split_batches
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    get_text_by_id,
    split_words,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAÉé\x00 \n ", max_size=40)))
def test_word_splitting_matches_regex_and_hashes_do_not_collide(texts):
    words = Words(pa.array(["skipped", *texts])[1:], fold=True)
    expected = [split_words(text or "", fold=True) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.strings().to_pylist() == all_words
    assert words.joined(np.arange(len(words)), words.counts).to_pylist() == [
        " ".join(doc_words) for doc_words in expected
    ]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


def test_split_batches_keeps_rows_intact():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 4, "c" * 4, "d" * 4, ""]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch[:0]], limit=10)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) < 10 for chunk in chunks)


def test_deduplicates_by_id_above_broadcast_limit(spark, monkeypatch, as_if_large):
    rows = make_edge_case_rows(["a", "b", "c"])
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    deduplicated_df = corpus.deduplicate_by_id(documents(spark, rows))
    assert sorted(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == list(get_text_by_id(rows).items())
