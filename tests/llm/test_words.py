"""Tests that word spans computed over a single buffer match splitting each text individually."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm.kernels.words import WordSpans

TEXTS = st.lists(
    st.none() | st.text("aaaaabé\x00\x08\x0e\xa0 \t\n\x0b\x0c\r", max_size=40),
    max_size=6,
)


@given(TEXTS)
def test_word_spans_match_bytes_split(texts):
    spans = WordSpans(pa.array(["sliced off", *texts], pa.string()).slice(1))
    words_per_text = [(text or "").encode().split() for text in texts]
    expected_words = [word for words in words_per_text for word in words]
    assert spans.counts.tolist() == [len(words) for words in words_per_text]
    assert [
        spans.data[start:stop].tobytes()
        for start, stop in zip(spans.starts, spans.stops)
    ] == expected_words
    assert spans.single_spaced()[0] == b"".join(word + b" " for word in expected_words)
    assert len(set(zip(expected_words, spans.hashes().tolist()))) == len(
        set(expected_words)
    )


def test_word_hash_depends_on_every_byte():
    distinct_words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    assert len(
        set(WordSpans(pa.array([" ".join(distinct_words)])).hashes().tolist())
    ) == len(distinct_words)
