"""Round-trip tests for writing, normalising and reading WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from reelwise.llm import warc
from tests.llm.support import make_unique_text, collect_dicts, with_conflicting_columns
from tests.support import make_df, to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FAKE_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\r\n\r\n"


def members(path):
    data, gzip_members = Path(path).read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return gzip_members


def make_resource_record(page_number, body):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.example/%d\r\nContent-Length: %d"
    return header % (page_number, len(body)) + b"\r\n\r\n" + body + b"\r\n\r\n"


def round_trip(spark, folder, rows, **write_options):
    warc.write_archives(
        with_conflicting_columns(
            make_df(spark, rows, PAGES_SCHEMA), "payload", "content"
        ).coalesce(1),
        f"{folder}/raw files",
        **write_options,
    )
    warc.normalise_archives(spark, f"{folder}/raw files", f"{folder}/split")
    return warc.read_records(warc.read_index(spark, f"{folder}/split"))


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    long_text = make_unique_text(0, 300_000)
    rows = [
        (1, "http://a.example/", "same"),
        (9, "http://b.example/\r\nWARC-Type: x", "same"),
        (None, "u", "same"),
        (2, None, None),
    ]
    rows += [
        (3, "", ""),
        (4, "http://é.example/", FAKE_RECORD),
        (4, "http://é.example/", FAKE_RECORD),
        (5, "u", long_text),
    ]
    records = round_trip(spark, tmp_path, rows, file_bytes=1500)

    def make_expected_row(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    expected = [
        (None, "same", 9),
        (1, "same", 9),
        (2, "", 3),
        (3, ""),
        (4, FAKE_RECORD),
        (4, FAKE_RECORD),
        (5, long_text),
        (9, "same"),
    ]
    assert to_sorted_rows(warc.resolve_revisits(records)) == [
        make_expected_row(*case) for case in expected
    ]
    records_by_id = {row["page_id"]: row for row in collect_dicts(records)}
    assert (
        records_by_id[4]["payload"] == FAKE_RECORD.encode()
        and records_by_id[4]["url"] == "http://é.example/"
    )
    assert (
        records_by_id[1]["declared_digest"]
        == f"sha1:{records_by_id[9]['payload_digest']}"
    )
    raw, normalised = (
        [members(path) for path in sorted(tmp_path.glob(f"{name}/*.warc.gz"))]
        for name in ("raw files", "split")
    )
    assert (
        len(raw) > 1
        and all(len(stream) == 1 for stream in raw)
        and sum(map(len, normalised)) == len(rows)
    )
    assert [stream[0] for stream in raw] == [
        b"".join(archive) for archive in normalised
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records = round_trip(
        spark,
        tmp_path,
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")],
        min_revisit_bytes=2,
    )
    assert to_sorted_rows(
        warc.resolve_revisits(records).select("page_id", "refers_to")
    ) == [(1, 2), (2, None), (3, None), (4, None)]


def test_third_party_and_corrupt_archives(spark, tmp_path):
    stream = b"".join(
        make_resource_record(n, make_unique_text(n, 4000).encode()) for n in range(20)
    )
    inputs = {
        "whole.warc.gz": gzip.compress(stream),
        "plain.warc": stream,
        "uneven.warc.gz": gzip.compress(stream[:777]) + gzip.compress(stream[777:]),
        "cut.warc.gz": gzip.compress(stream)[:200_000],
        "junk.warc": make_resource_record(0, b"fine") + b"not a record",
    }
    (source_dir := tmp_path / "in").mkdir()
    for name, content in inputs.items():
        (source_dir / name).write_bytes(content)
    report = {
        Path(row["source"]).name: row
        for row in collect_dicts(
            warc.normalise_archives(spark, str(source_dir), f"{tmp_path}/out")
        )
    }
    for name in ("whole.warc.gz", "plain.warc", "uneven.warc.gz"):
        assert (report[name]["n_records"], report[name]["error"]) == (20, None)
        assert b"".join(members(report[name]["path"].removeprefix("file:"))) == stream
    assert (
        0 < report["cut.warc.gz"]["n_records"] < 20 and report["cut.warc.gz"]["error"]
    )
    assert report["junk.warc"]["n_records"] == 1 and report["junk.warc"]["error"]
    filtered_index = warc.read_index(spark, f"{tmp_path}/out").filter(
        "url = 'http://a.example/19'"
    )
    assert (
        to_sorted_rows(warc.read_records(filtered_index).select("payload"))
        == [(make_unique_text(19, 4000).encode(),)] * 3
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source_dir), f"{tmp_path}/out")


def test_empty_table(spark, tmp_path):
    assert collect_dicts(warc.resolve_revisits(round_trip(spark, tmp_path, []))) == []
