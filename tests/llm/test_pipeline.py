"""Tests that each corpus pipeline stage removes the bad data it targets and preserves clean documents."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from reelwise.llm.corpus import TABLES
from reelwise.scratch import store
from tests.llm.support import make_unique_text, collect_dicts, with_conflicting_columns
from tests.support import make_df


def write_benchmark(folder, item_text):
    pq.write_table(
        pa.table({"item_id": [1], "text": [item_text]}), folder / "benchmark.parquet"
    )


def test_every_stage_takes_effect(spark, tmp_path):
    footer = make_unique_text(1, 20)
    benchmark_item = make_unique_text(2, 30)
    article = make_unique_text(3, 3000)
    texts = {
        1: f"{make_unique_text(11, 80)}\n{footer}",
        2: f"{make_unique_text(12, 80)}\n{footer}",
        3: f"{make_unique_text(11, 80)}\n{footer}",
        4: article,
        5: f"{article} edited",
        6: f"{make_unique_text(16, 500)} {benchmark_item} {make_unique_text(17, 500)}",
        7: "0 1 2 3 ### 4",
        8: None,
        None: make_unique_text(19, 40),
    }
    write_benchmark(tmp_path, benchmark_item)
    rows = [
        (doc_id, text, "xx", None, text and len(text)) for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[0]], TABLES["documents"]),
        "n_lines_removed",
        "ambiguous",
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage_input, docs = docs, store(stage(spark, docs, str(tmp_path)), name)
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in stage_input.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[7, 8], [3], [1, 5], [6], []]
    output_by_id = {row["doc_id"]: row for row in collect_dicts(docs)}
    assert {doc_id: row["text"] for doc_id, row in output_by_id.items()} == {
        1: texts[1],
        2: make_unique_text(12, 80),
        4: article,
        None: texts[None],
    }
    assert all(
        row["round_trips"]
        and row["n_tokens"] > 0
        and row["n_chars"] == len(row["text"])
        for row in output_by_id.values()
    )


def test_keeps_only_first_occurrence_of_short_footer(spark, tmp_path):
    texts = [f"{make_unique_text(n, 20)}\nBack to top" for n in range(4)]
    docs = make_df(
        spark,
        [(n, text, "xx", None, len(text)) for n, text in enumerate(texts)],
        TABLES["documents"],
    )
    actual = collect_dicts(
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in actual] == [
        texts[0],
        make_unique_text(1, 20),
        make_unique_text(2, 20),
        make_unique_text(3, 20),
    ]


def test_empty_corpus(spark, tmp_path):
    write_benchmark(tmp_path, "a b c d e")
    make_df(spark, [], TABLES["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
