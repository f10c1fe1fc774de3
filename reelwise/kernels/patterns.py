"""Multi-pattern text matching against one block of patterns."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa

FOUND_SCHEMA = "pattern string, id bigint"


class PatternBlock:
    """An Aho-Corasick automaton built from rows of pattern, literal (a required substring), regex and limit.

    Texts containing the literal are verified against the pattern's regex. Without a regex, the literal is sufficient.
    A pattern with a limit is removed after matching that many texts and is not evaluated again.
    """

    def __init__(self, patterns: pa.RecordBatch):
        self.by_literal = defaultdict(dict)
        self.n_wanted = {}
        for row in patterns.select(
            ["pattern", "literal", "regex", "limit"]
        ).to_pylist():
            self.by_literal[row["literal"]][row["pattern"]] = row[
                "regex"
            ] and re.compile(row["regex"])
            self.n_wanted[row["pattern"]] = (
                math.inf if row["limit"] is None else row["limit"]
            )
        self.automaton = ahocorasick.Automaton()
        for literal in filter(None, self.by_literal):
            self.automaton.add_word(literal, literal)
        self.automaton.make_automaton()

    def _patterns_in(self, text: str) -> list[str]:
        literals = (
            {literal for _, literal in self.automaton.iter(text)}
            if len(self.automaton)
            else set()
        )
        matches = []
        for literal in literals | {""}:
            active_patterns = self.by_literal[literal]
            for pattern in [
                pattern
                for pattern, regex in active_patterns.items()
                if not regex or regex.match(text)
            ]:
                matches.append(pattern)
                self.n_wanted[pattern] -= 1
                if self.n_wanted[pattern] <= 0:
                    del active_patterns[pattern]
        return matches

    def search(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield a batch of (pattern, id) matches, using a single automaton pass over each ``text``."""
        matches = pa.array(
            map(self._patterns_in, texts["text"].to_pylist()), pa.list_(pa.string())
        )
        yield pa.record_batch(
            {
                "pattern": matches.flatten(),
                "id": texts["id"].take(matches.value_parent_indices()),
            }
        )
