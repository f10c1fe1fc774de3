"""Repeated-phrase detection: key word windows by anchor hash, verify duplicates, and locate them with Aho-Corasick."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain, groupby, islice, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelwise.llm.kernels.arrays import lengths_to_offsets, chunk_bounds, concat_ranges
from reelwise.llm.kernels.words import WordSpans, mixed

_BYTES_AT_ONCE = 1 << 18
_ROWS_AT_ONCE = 8192
_DOCUMENT = ("_doc", "_variant")
_PLACE = [*((name, pa.int64()) for name in _DOCUMENT), ("start", pa.int32())]
_EXCERPT = pa.schema(
    [*_PLACE, ("key", pa.int64()), ("lane", pa.int32()), ("text", pa.binary())]
)
_PHRASE = pa.schema(
    [("key", pa.int64()), ("lanes", pa.list_(pa.int32())), ("text", pa.binary())]
)
_SPAN = pa.schema([*_PLACE, ("stop", pa.int32())])


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_AT_ONCE):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _iter_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in names))


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into chunks whose arrays fit in the CPU cache."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch.slice(start, stop - start)
            for start, stop in chunk_bounds(lengths, _BYTES_AT_ONCE)
        )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchor_spans(
    words: WordSpans, window: int, gram: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    doc_offsets = words.firsts
    n_windows = np.maximum(words.counts - window + 1, 0)
    ngram_hashes = _sliding_reduce(words.hashes(), gram, mixed)
    window_starts = concat_ranges(doc_offsets, n_windows)
    anchors = _sliding_reduce(ngram_hashes, window - gram + 1, np.minimum)[
        window_starts
    ]
    is_span_start = np.ones(len(window_starts), bool)
    is_span_start[1:] = (anchors[1:] != anchors[:-1]) | (
        ngram_hashes[window_starts[:-1]] == anchors[:-1]
    )
    is_span_start[lengths_to_offsets(n_windows)[:-1][n_windows > 0]] = True
    first_windows = np.flatnonzero(is_span_start)
    starts = window_starts[first_windows]
    stops = starts + np.diff(first_windows, append=len(window_starts)) + window - 1
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ngram_hashes)])
    return doc_idx, {
        "start": (starts - doc_offsets[doc_idx]).astype(np.int32),
        "length": (stops - starts).astype(np.int32),
        "anchor": anchors[first_windows].view(np.int64),
        "wording": (prefix_sums[stops - gram + 1] - prefix_sums[starts]).astype(
            np.int32
        ),
    }


def anchored_stretches(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into spans of consecutive windows that share an anchor position.

    A window's anchor (its minimizer) is the minimum hash of its ``gram``-word n-grams, so equal windows have equal
    anchors. ``wording`` is a weak hash of the whole span, used only to estimate the distinct spans per anchor.
    """
    for batch in _chunk_batches(batches):
        doc_idx, columns = _find_anchor_spans(WordSpans(batch["text"]), window, gram)
        yield pa.record_batch(
            {name: batch[name].take(doc_idx) for name in _DOCUMENT} | columns
        )


def _extract_excerpts(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    words = WordSpans(batch["text"])
    normalised, word_offsets = words.single_spaced()
    start, length, anchor, lane, is_varied = (
        field.to_numpy(False) for field in batch["stretches"].flatten().flatten()
    )
    doc_idx = np.repeat(
        np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
    )
    n_words = np.where(is_varied, window, length)
    n_excerpts = length - n_words + 1
    all_span_idx = np.repeat(np.arange(len(start)), n_excerpts)
    all_starts = concat_ranges(start, n_excerpts)
    split_points = range(_ROWS_AT_ONCE, len(all_starts), _ROWS_AT_ONCE)
    for span_idx, starts in zip(
        np.split(all_span_idx, split_points), np.split(all_starts, split_points)
    ):
        first_words = words.firsts[doc_idx[span_idx]] + starts
        bounds = zip(
            word_offsets[first_words].tolist(),
            word_offsets[first_words + n_words[span_idx]].tolist(),
        )
        texts = [normalised[low : high - 1] for low, high in bounds]
        keys, rekey_rows = anchor[span_idx], np.flatnonzero(is_varied[span_idx])
        keys[rekey_rows] = [
            xxh3_64_intdigest(texts[row]) >> 1 for row in rekey_rows.tolist()
        ]
        doc_keys = (batch[name].take(doc_idx[span_idx]) for name in _DOCUMENT)
        yield pa.record_batch(
            [*doc_keys, starts.astype(np.int32), keys, lane[span_idx], texts],
            schema=_EXCERPT,
        )


def cut_excerpts(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each span in ``stretches``, keyed by anchor.

    Spans flagged as varied instead yield one excerpt per window, keyed by that window's hash.
    """
    for batch in _chunk_batches(batches):
        yield from _extract_excerpts(batch, window)


def _find_repeated_passages(
    key: int, excerpts: list[tuple], window: int
) -> Iterator[tuple]:
    """Yield the maximal passages of one key's distinct excerpts in which every window occurs at least twice."""
    yield from ((key, lanes, text) for _, text, count, lanes in excerpts if count > 1)
    if len(excerpts) == 1 or all(count > 1 for _, _, count, _ in excerpts):
        return
    window_counts, bounds = Counter(), []
    for _, text, _, _ in excerpts:
        word_offsets = list(
            accumulate((len(word) + 1 for word in text.split()), initial=0)
        )
        bounds.append(
            [
                (start, stop - 1)
                for start, stop in zip(word_offsets, word_offsets[window:])
            ]
        )
        window_counts.update([text[start:stop] for start, stop in bounds[-1]])
    for (_, text, count, lanes), windows in zip(excerpts, bounds):
        if count == 1:
            for is_repeated, run in groupby(
                windows, lambda span: window_counts[text[span[0] : span[1]]] > 1
            ):
                if is_repeated:
                    run = list(run)
                    yield key, lanes, text[run[0][0] : run[-1][1]]


def confirm_phrases(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Verify repeated passages by exact comparison. Expects distinct excerpts with counts, sorted by key."""
    rows = chain.from_iterable(
        _iter_rows(batch, "key", "text", "count", "lanes") for batch in batches
    )
    passages = (
        _find_repeated_passages(key, list(excerpts), window)
        for key, excerpts in groupby(rows, itemgetter(0))
    )
    return _to_record_batches(chain.from_iterable(passages), _PHRASE)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


class PhraseAutomaton:
    """Aho-Corasick automaton over one shard's phrases.

    Words are dictionary-encoded against the shard's vocabulary, giving one state per word rather than per byte.
    Out-of-vocabulary words share one ID that appears in no phrase.
    """

    def __init__(self, phrases: pa.RecordBatch):
        words = pc.split_pattern(phrases["text"].unique(), " ")
        encoded = words.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.automaton = ahocorasick.Automaton(
            ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE
        )
        for phrase in self._spelled(words, encoded.indices):
            self.automaton.add_word(phrase)
        self.automaton.make_automaton()

    @staticmethod
    def _spelled(words: pa.ListArray, word_ids: pa.Array) -> Iterator[tuple[int, ...]]:
        flat_ids = tuple(word_ids.to_numpy().tolist())
        return (
            flat_ids[start:stop]
            for start, stop in pairwise(words.offsets.to_numpy().tolist())
        )

    def _spans(self, texts: pa.Array) -> Iterator[list[list[int]]]:
        words = pc.split_pattern(texts, " ")
        word_ids = pc.index_in(words.flatten(), self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        for text in self._spelled(words, word_ids):
            yield merge_spans(
                (last + 1 - n_words, last + 1)
                for last, n_words in self.automaton.iter(text)
            )

    def search(self, excerpts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield phrase matches as document-relative word spans. Duplicate excerpts are scanned only once."""
        texts = excerpts["text"].dictionary_encode()
        matches = list(self._spans(texts.dictionary))
        text_idx = texts.indices.to_numpy()
        n_spans = np.array([len(spans) for spans in matches])
        spans = np.array(list(chain.from_iterable(matches)), np.int32).reshape(-1, 2)
        excerpt_idx = np.repeat(np.arange(len(excerpts)), n_spans[text_idx])
        starts, stops = spans[
            concat_ranges(lengths_to_offsets(n_spans)[text_idx], n_spans[text_idx])
        ].T
        offsets = excerpts["start"].to_numpy()[excerpt_idx]
        doc_keys = (excerpts[name].take(excerpt_idx) for name in _DOCUMENT)
        yield pa.record_batch(
            [*doc_keys, offsets + starts, offsets + stops], schema=_SPAN
        )


def without_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """Remove word spans from each text. Return the text, original and removed word counts, and merged spans."""
    words = WordSpans(texts)
    cleaned = texts.cast(pa.binary()).to_pylist()
    n_removed = []
    all_spans = []
    bounds = zip(
        starts.flatten().to_numpy().tolist(), stops.flatten().to_numpy().tolist()
    )
    for row, n_spans in enumerate(starts.value_lengths().fill_null(0).to_pylist()):
        spans = merge_spans(islice(bounds, n_spans))
        n_removed.append(sum(stop - start for start, stop in spans))
        all_spans.append([tuple(span) for span in spans])
        if spans:
            word_offsets = np.append(
                words.starts[words.firsts[row] :][: words.counts[row]],
                words.offsets[row + 1],
            )
            retained_ranges = batched(
                word_offsets[[0, *chain.from_iterable(spans), -1]].tolist(), 2
            )
            cleaned[row] = b"".join(
                words.data[start:stop] for start, stop in retained_ranges
            ).rstrip()
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    columns = {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_words": pa.array(words.counts, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "spans": pa.array(all_spans, span_type),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
