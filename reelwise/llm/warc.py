"""Web archives: writing pages as WARC, making whole-file gzip archives splittable, and reading records by offset.

A single-stream gzip archive must be read sequentially by one task. ``normalise_archives`` does this once. After that,
records support random access, and filtering the index limits which records are decompressed.

Tasks stream files through Arrow's file systems, so folders must be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.llm.corpus import configure
from reelwise.llm.kernels import warc as kernel
from reelwise.operators.frames import as_skew_join_lookup
from reelwise.scratch import store
from reelwise.session import releasing_shuffles
from reelwise.sources import files

FILE_BYTES = 1 << 30
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "file string, offset bigint, length bigint, " + ", ".join(
    f"{column} string" for column in kernel.FIELDS
)


def _require_empty_folder(spark: SparkSession, folder: str) -> str:
    if files.names_in(configure(spark), folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.qualify_path(spark, folder)


def _commit(manifest: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and save their ``manifest``, which also serves as the folder's completion marker."""
    spark = manifest.sparkSession
    with releasing_shuffles(spark):
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _record_id(capture: Column) -> Column:
    """Derive a deterministic record id from the content, so that task retries write the same id."""
    digest = md5(concat(to_json(capture), F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to the empty ``folder``; return path and n_records.

    Each file is one gzip stream of about ``file_bytes`` before compression. The payload is the UTF-8 html, or empty
    if null. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest page_id
    (then url; nulls lowest) is the response and the rest are revisits. Duplicate rows produce records with the same
    id. A null url is written as ``about:blank``, and whitespace in a url is percent-encoded. Other columns are
    ignored, and empty input produces no archives. ``captured_at`` defaults to the current time.
    """
    folder = _require_empty_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    capture = col("capture")
    rows = pages.select(
        struct("page_id", "url").alias("capture"), payload.alias("payload")
    )
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = rows.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = duplicates.agg(
        F.max(capture).alias("original"), count("*").alias("n")
    ).where(col("n") > 1)
    rows = rows.join(
        store(duplicates.drop("n"), "repeated-payloads"), "content", "left"
    )
    is_revisit = isnotnull("original") & (capture != col("original"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": _target_uri(capture.url),
        "WARC-Page-ID": capture.page_id.cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(col("original.url"))),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    header_text = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *(concat(lit(f"{name}: "), value) for name, value in headers.items()),
    )
    rows = rows.select(
        header_text.alias("head"), "payload", is_revisit.alias("is_revisit")
    )
    write = partial(
        kernel.write_streams, folder=folder, file_bytes=file_bytes, level=level
    )
    return _commit(rows.mapInArrow(write, from_arrow_schema(kernel.MANIFEST)), folder)


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` and ``*.warc`` under ``source`` to the empty ``folder``, one gzip member per record.

    Record bytes and order are preserved regardless of the input's member boundaries. Each archive gets a JSON Lines
    sidecar, ``<name>.idx``, with every record's offset and length. Returns source, path, n_records, index_path and
    error per file. For a corrupt archive, records before the corruption are kept and ``error`` is set. Empty files
    are skipped, and no rows are returned if there are no files. The source is not modified.
    """
    folder = _require_empty_folder(spark, folder)
    listing = spark.read.format("binaryFile").load(
        source, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    stem = regexp_extract("path", r"([^/]*)\.warc(\.gz)?$", 1)
    name = concat(
        stem, lit("-"), substring(md5("path"), 1, 16), lit(kernel.ARCHIVE_SUFFIX)
    )
    rewrite = partial(kernel.normalise_files, folder=folder, level=level)
    manifest = listing.select("path", name.alias("name")).mapInArrow(
        rewrite, from_arrow_schema(kernel.NORMALISED)
    )
    return _commit(manifest, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's path, offset, length and main header fields from a normalised folder's sidecar indexes."""
    entries = (
        configure(spark)
        .read.schema(_INDEX_SCHEMA)
        .json(folder, pathGlobFilter=f"*{kernel.INDEX_SUFFIX}", mode="FAILFAST")
    )
    path = concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    return entries.withColumns(
        {"path": path, "page_id": col("page_id").try_cast("bigint")}
    ).drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from ``read_index``.

    Returns their header fields, the ``payload`` without HTTP headers, and its ``payload_digest``, the base-32 SHA-1
    of the bytes read. Revisit records have no payload or digest.
    """
    records = index.select("path", "offset", "length").mapInArrow(
        kernel.fetch_records, from_arrow_schema(kernel.RECORDS)
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to per record, with revisits resolved.

    A revisit takes its size and digest from the referenced record, and ``refers_to`` is that record's page_id. All
    three are null if the referenced record is not in ``records``.
    """
    size = length("payload").cast("bigint").alias("payload_bytes")
    summary = struct("page_id", size, "payload_digest").alias("own")
    records = store(
        records.select("record_id", "record_type", "refers_to", summary),
        "record-summaries",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    targets = originals.groupBy(col("record_id").alias("refers_to")).agg(
        F.max("own").alias("target")
    )
    revisits = records.where(is_revisit).join(
        as_skew_join_lookup(targets), "refers_to", "left"
    )
    revisits = revisits.select(
        "own.page_id",
        "target.payload_bytes",
        "target.payload_digest",
        "record_type",
        col("target.page_id").alias("refers_to"),
    )
    return originals.select("own.*", "record_type").unionByName(
        revisits, allowMissingColumns=True
    )
