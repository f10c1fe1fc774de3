"""Speculative byte-pair encoding of a batch: tokenize greedily, verify, and re-encode only the words that fail."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from reelwise.llm.kernels.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    chunk_bounds,
    concat_ranges,
)

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NEVER = 2**31 - 1
_BYTES_AT_ONCE = 1 << 17
_LONG_WORD = 64

RaggedArray = tuple[np.ndarray, np.ndarray]


class MergeRules:
    """BPE merge rules, built from rows of (left, right, merged) token ids in rank order."""

    def __init__(self, rules: np.ndarray, n_tokens: int):
        left, right, self.result = rules.T.copy()
        self.n_tokens = n_tokens
        self._pairs = pd.Index(left * n_tokens + right)
        self.born = np.full(n_tokens, -1)
        self.born[self.result] = np.arange(len(rules))
        self.left, self.right = np.zeros((2, n_tokens), np.int64)
        self.left[self.result], self.right[self.result] = left, right
        if (
            len(set(self.result)) < len(rules)
            or (self.born[rules[:, :2]].T >= self.born[self.result]).any()
        ):
            raise ValueError(
                "Each token must come from one merge, which ranks after the merges of its parts"
            )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or a sentinel above all ranks if the pair has no merge rule."""
        ranks = self._pairs.get_indexer(left * self.n_tokens + right)
        ranks[ranks < 0] = _NEVER
        return ranks

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its own bytes.

        Undoes the merges that produced the two tokens in reverse order. A pair is incompatible if, at any step, the
        subtokens on either side of the boundary would have merged before the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        rank_limit = np.full(len(left), _NEVER)
        while len(active_pairs):
            crosses_boundary = self.rank(left, right) < rank_limit
            is_compatible[active_pairs[crosses_boundary]] = False
            left_rank = self.born[left]
            right_rank = self.born[right]
            remaining = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            undo_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so a cross-boundary merge precedes the right token's on a tie.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[remaining]
            left = np.where(undo_left, self.right[left], left)[remaining]
            right = np.where(undo_left, right, self.left[right])[remaining]
            active_pairs = active_pairs[remaining]
        return is_compatible

    def apply(self, tokens: np.ndarray, word_ids: np.ndarray) -> RaggedArray:
        """Run exact BPE vectorized over short words. Each pass applies every word's leftmost lowest-ranked merge."""
        finished = [(tokens[:0], word_ids[:0])]
        while len(tokens):
            ranks = np.append(self.rank(tokens[:-1], tokens[1:]), _NEVER)
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks[starts - 1] = _NEVER
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), starts
            )
            has_merge = best_merges >> 32 < _NEVER
            positions = best_merges[has_merge] & 0xFFFFFFFF
            is_active = np.repeat(has_merge, np.diff(starts, append=len(tokens)))
            finished.append((tokens[~is_active], word_ids[~is_active]))
            tokens[positions] = self.result[ranks[positions]]
            is_active[positions + 1] = False
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
        return tuple(np.concatenate(column) for column in zip(*finished))

    def apply_to_long(
        self, word: np.ndarray, rank_by_pair: Mapping[int, int]
    ) -> np.ndarray:
        """Run exact BPE on a single word of any length, using a min-heap of candidate merges."""
        ranks = self.rank(word[:-1], word[1:]).tolist()
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < _NEVER)
        tokens, end = [*word.tolist(), None], len(word)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_merge_rank(pos: int) -> int | None:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return None
            return rank_by_pair.get(tokens[pos] * self.n_tokens + tokens[next_pos[pos]])

        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self.result[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for neighbour in (prev_pos[pos], pos):
                    if (new_rank := get_merge_rank(neighbour)) is not None:
                        heapq.heappush(heap, (new_rank, neighbour))
        return np.array([token for token in tokens if token is not None])

    def as_mapping(self) -> dict[int, int]:
        """Return the mapping from packed token pair to merge rank that ``apply_to_long`` expects."""
        return dict(zip(self._pairs.tolist(), range(len(self._pairs))))


class TokenTrie:
    """Byte trie for vectorized longest-match lookups. The tokens must include every single byte."""

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(1, len(token) + 1)},
            key=lambda p: (len(p), p),
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.token_at = np.array([tokens.get(prefix, -1) for prefix in prefixes])
        self._edges = pd.Index(
            [nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in prefixes]
        )

    def greedy(self, data: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Tokenize each word by left-to-right longest match, returning the tokens and the word index of each."""
        word_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_end = offsets[1:][word_ids]
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        token = self.token_at[nodes]
        token_end = starts + 1
        depth = 1
        while len(starts):
            in_bounds = np.flatnonzero(starts + depth < word_end[starts])
            starts = starts[in_bounds]
            nodes = self._edges.get_indexer(
                nodes[in_bounds] * 256 + data[starts + depth]
            )
            matched = np.flatnonzero(nodes >= 0)
            starts = starts[matched]
            nodes = nodes[matched]
            depth = depth + 1
            terminal = np.flatnonzero(self.token_at[nodes] >= 0)
            token[starts[terminal]], token_end[starts[terminal]] = (
                self.token_at[nodes[terminal]],
                starts[terminal] + depth,
            )
        is_token_start = np.zeros(len(data), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = token_end[positions[token_end[positions] < word_end[positions]]]
        return token[is_token_start], word_ids[is_token_start]


class Codec:
    """Byte-level BPE tokenizer built from ``token_bytes`` by id (None if unused), merge ``rules`` and ``added`` tokens.

    Characters in ``symbols`` are treated as neither letters nor digits, regardless of their Unicode category.
    """

    def __init__(
        self,
        token_bytes: Sequence[bytes | None],
        rules: np.ndarray,
        added: Mapping[str, int],
        symbols: str,
    ):
        self._symbols = frozenset(symbols)
        self._as_symbols = dict.fromkeys(map(ord, symbols), "?")
        self.spellings = pa.array(token_bytes, pa.binary())
        self.merges = MergeRules(rules, len(token_bytes))
        added_ids = set(added.values())
        vocab = {
            subword: token
            for token, subword in enumerate(token_bytes)
            if subword and token not in added_ids
        }
        self.byte_tokens = np.array([vocab[bytes([byte])] for byte in range(256)])
        # A token is a valid greedy candidate only if its own bytes encode to that single token.
        data, offsets = to_byte_buffer(pa.array(list(vocab), pa.binary()))
        _, word_ids = self._exactly(data, offsets, np.arange(len(vocab)))
        candidates = {
            subword: vocab[subword]
            for subword, n in zip(vocab, np.bincount(word_ids))
            if n == 1
        }
        self.trie = TokenTrie(
            candidates | {text.encode(): token for text, token in added.items()}
        )
        self._words = regex.compile(WORD_PATTERN)
        self._added = sorted(added, key=len, reverse=True)
        self._around_added = regex.compile(
            f"({'|'.join(map(regex.escape, self._added))})"
        )

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii() or self._symbols.isdisjoint(text):
            return self._words.findall(text)
        boundaries = accumulate(
            map(len, self._words.findall(text.translate(self._as_symbols))), initial=0
        )
        return [text[start:stop] for start, stop in pairwise(boundaries)]

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into words. Every occurrence of an added token becomes a separate word."""
        if not any(token in text for token in self._added):
            return self._plain_words(text)
        parts = self._around_added.split(text)
        return [
            word
            for i, part in enumerate(parts)
            for word in ([part] if i % 2 else self._plain_words(part))
        ]

    def _exactly(
        self, data: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
    ) -> RaggedArray:
        lengths = np.diff(offsets)
        short_ids = word_ids[lengths[word_ids] <= _LONG_WORD]
        long_ids = word_ids[lengths[word_ids] > _LONG_WORD]
        initial_tokens = self.byte_tokens[
            data[concat_ranges(offsets[short_ids], lengths[short_ids])]
        ]
        results = [
            self.merges.apply(initial_tokens, np.repeat(short_ids, lengths[short_ids]))
        ]
        rank_by_pair = self.merges.as_mapping() if len(long_ids) else {}
        for i in long_ids:
            tokens = self.merges.apply_to_long(
                self.byte_tokens[data[offsets[i] : offsets[i + 1]]], rank_by_pair
            )
            results.append((tokens, np.full(len(tokens), i)))
        return tuple(np.concatenate(column) for column in zip(*results))

    def speculate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the greedy tokens, their word indexes, and a mask of the words with an incompatible adjacent pair."""
        tokens, word_ids = self.trie.greedy(data, offsets)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[
                pair_starts[
                    ~self.merges.compatible(
                        tokens[pair_starts], tokens[pair_starts + 1]
                    )
                ]
            ]
        ] = True
        return tokens, word_ids, failed

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(distinct_words)
        tokens, word_ids, failed = self.speculate(data, offsets)
        accepted = ~failed[word_ids]
        fallback_tokens, fallback_word_ids = self._exactly(
            data, offsets, np.flatnonzero(failed)
        )
        word_ids = np.concatenate([word_ids[accepted], fallback_word_ids])
        tokens = np.concatenate([tokens[accepted], fallback_tokens])[
            np.argsort(word_ids, kind="stable")
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_ids)).astype(np.int32),
            tokens.astype(np.int32),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, treating nulls as empty. Each distinct word is encoded once per batch."""
        word_arrays = [
            pa.array(self.split(text or ""), pa.string()) for text in texts.to_pylist()
        ]
        word_offsets = lengths_to_offsets([len(words) for words in word_arrays])
        if not word_offsets[-1]:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        words = pa.concat_arrays(word_arrays).dictionary_encode()
        chunks = chunk_bounds(
            pc.binary_length(words.dictionary).to_numpy(), _BYTES_AT_ONCE
        )
        encoded = pa.concat_arrays(
            [self._encode_words(words.dictionary[start:stop]) for start, stop in chunks]
        )
        encoded = encoded.take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(word_offsets), encoded.values
        )


def decode(token_bytes: pa.Array, token_ids: pa.Array) -> pa.Array:
    """Decode each list of ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
    ids = token_ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    offsets = lengths_to_offsets(
        token_ids.value_lengths().fill_null(0).to_numpy()
    ).astype(np.int32)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.take(valid_ids).fill_null(b"")),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
