"""Tests that the suffix array sorts lexicographically and line deduplication matches a sequential scan."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql.functions import array, transform

from reelwise.llm import lines, queries
from reelwise.llm.suffixes import SuffixArray
from tests.llm.support import (
    corpus,
    preserves_conflicting_columns,
    make_unique_text,
    collect_dicts,
    uses_python_workers,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows


def brute_force(rows, min_lines, long_line, min_copies=3):
    seen = set()
    line_counts = Counter(
        line.strip(" \t\r") for _, text in rows for line in text.split("\n")
    )
    for doc_id, text in sorted(rows):
        doc_lines = text.split("\n")
        non_blank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(doc_lines)
            if line.strip(" \t\r")
        ]
        deleted = set()
        for position, (_, line) in enumerate(non_blank_lines):
            is_boilerplate = (
                min_copies
                and line_counts[line] >= min_copies
                and any(map(str.isalnum, line))
            )
            for run_length in {
                min_lines,
                (
                    1
                    if is_boilerplate or (long_line and len(line) >= long_line)
                    else min_lines
                ),
            }:
                line_nos, run = zip(*non_blank_lines[position : position + run_length])
                if len(run) == run_length:
                    deleted.update(line_nos if run in seen else ())
                    seen.add(run)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(doc_lines) if line_no not in deleted
        ), len(deleted)


def test_suffix_array_order_and_longest_common_prefixes(spark):
    rng = random.Random(0)
    base_sequence = rng.choices([1, 2], k=21)
    sequences = [
        base_sequence[: rng.randint(1, 21)] + rng.choices([1, 2], k=rng.randint(0, 3))
        for _ in range(12)
    ] + [[1] * 20]
    symbols = [
        (sequence_id, position, symbol)
        for sequence_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    suffix_array = SuffixArray.build(
        make_df(spark, symbols, "owner int, place int, rank bigint"),
        ["owner"],
        through=3,
    )
    assert suffix_array.spans == [1, 2, 3, 6, 12, 24]

    def get_symbols(suffix):
        return sequences[suffix["owner"]][suffix["place"] :]

    sorted_suffixes = sorted(
        collect_dicts(suffix_array.suffixes()), key=lambda suffix: suffix["ranks"]
    )
    assert [get_symbols(suffix) for suffix in sorted_suffixes] == sorted(
        sequence[position:]
        for sequence in sequences
        for position in range(len(sequence))
    )
    suffix_schema = suffix_array.suffixes().schema.simpleString()
    pairs = make_df(
        spark,
        list(zip(sorted_suffixes, sorted_suffixes[1:])),
        f"low {suffix_schema}, high {suffix_schema}",
    )
    pairs_with_lcp = collect_dicts(suffix_array.with_common_prefix(pairs))
    assert len(pairs_with_lcp) == len(symbols) - 1
    assert all(
        pair["lcp"]
        == len(commonprefix([get_symbols(pair["low"]), get_symbols(pair["high"])]))
        for pair in pairs_with_lcp
    )


@pytest.mark.parametrize("min_copies", [None, lines.MIN_COPIES])
@pytest.mark.parametrize("min_lines, long_line", [(2, 8), (5, 8), (1, None)])
def test_matches_sequential_scan(spark, min_lines, long_line, min_copies):
    rng = random.Random(min_lines)
    line_pool = [
        "a",
        "b",
        " b\r",
        "",
        "a long line",
        *(f"l{n}" for n in range(25 if min_lines < 5 else 0)),
    ]
    rows = [
        (n, "\n".join(rng.choices([*line_pool, f"own {n}"], k=rng.randint(1, 12))))
        for n in range(80)
    ]
    result = lines.remove_repeated_lines(
        corpus(spark, rows), min_lines, long_line, min_copies
    ).drop("removed_runs")
    assert not uses_python_workers(result)
    assert to_sorted_rows(result) == list(
        brute_force(rows, min_lines, long_line, min_copies)
    )


def test_removes_short_boilerplate_but_keeps_braces_and_rare_short_lines(spark):
    # The documents and copyright notice are synthetic.
    notice = "All rights reserved."
    rows = [
        (1, f"Yes.\none\n}}\nuno\n{notice}"),
        (2, f"{notice}\ntwo\n}}\ndos\nYes."),
        (3, f"}}\nthree\n {notice}"),
    ]
    assert to_sorted_rows(
        lines.remove_repeated_lines(corpus(spark, rows)).drop("removed_runs")
    ) == [
        (1, rows[0][1], 0),
        (2, "two\n}\ndos\nYes.", 1),
        (3, "}\nthree", 1),
    ]


def test_query_matches_sequential_scan(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert to_sorted_rows(
        queries.deduplicated_lines(spark, sample_dir).drop("removed_runs")
    ) == list(brute_force(rows, 2, 50))


def test_maximal_runs_and_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, "x\na\nb\nc\nd\ne\ny"),
        (2, "a\nb\n\nc\nd\ne\nz\nx"),
        (3, None),
        (4, ""),
        (5, "p\nq"),
        (5, "p\nq"),
    ]
    rows += [
        (None, "p\nq\nr"),
        (6, f"{long_text}\np\nq"),
        (7, make_unique_text(0, 50_000)),
        (8, make_unique_text(0, 50_000)),
    ]
    result = lines.remove_repeated_lines(
        with_conflicting_columns(corpus(spark, rows), "deleted", "n_lines_removed")
    )
    assert preserves_conflicting_columns(result)
    runs = transform(
        "removed_runs",
        lambda run: array(
            run.line_no, run.n_lines, run.source_doc_id, run.source_line_no
        ),
    )
    assert to_sorted_rows(result.select("doc_id", "text", "n_lines_removed", runs)) == [
        (None, "r", 2, [[0, 2, 5, 0]]),
        (1, "x\na\nb\nc\nd\ne\ny", 0, []),
        (2, "\nz\nx", 5, [[0, 5, 1, 1]]),
        (3, None, 0, []),
        (4, "", 0, []),
        (5, "p\nq", 0, []),
        (5, "p\nq", 0, []),
        (6, long_text, 2, [[30_000, 2, 5, 0]]),
        (7, make_unique_text(0, 50_000), 0, []),
        (8, "", 1, [[0, 1, 7, 0]]),
    ]


def test_empty_table(spark):
    assert collect_dicts(lines.remove_repeated_lines(corpus(spark, []))) == []
