"""Write pages as WARC records, deduplicating large payloads, and read records by location."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.llm.frames import map_rows, text_or_empty
from sparklane.llm.warc.members import (
    MemberLocation,
    MemberReader,
    MemberWriter,
    iter_members,
)
from sparklane.llm.warc.records import (
    RECORD_SCHEMA,
    Capture,
    parse_capture,
    format_record,
    parse_record,
)
from sparklane.operators.skew import join_lookups
from sparklane.session import get_shuffle_partitions
from sparklane.storage.files import to_uri
from sparklane.storage.workspace import stage

MIN_DEDUP_BYTES = 1000
TARGET_FILE_BYTES = 1 << 30
UNKNOWN_URL = "about:blank"

_MANIFEST_SCHEMA = "page_id long, url string, file string, offset long, length long"
_OFFSET_BUCKET_BYTES = 16 << 10
_HEAD_BYTES = 64 << 10


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder and return the `read_captures` manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least `min_dedup_bytes` are
    deduplicated: the page with the largest id becomes a response record and the others become revisits. Null ids sort
    lowest, null URLs default to `UNKNOWN_URL`, duplicate rows produce identical records, and other columns are ignored.
    Payloads are never truncated. Empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    digest = F.when(
        F.octet_length(payload) >= min_dedup_bytes, F.unhex(F.sha2(payload, 256))
    ).alias("digest")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        url_or_default().alias("url"),
        payload.alias("payload"),
        digest,
    )

    by_digest = hashed.filter("digest IS NOT NULL").groupBy("digest")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    joined = join_lookups(
        hashed,
        stage(originals.filter("copies > 1").drop("copies")),
        spread_by="page_id",
        how="left",
    )
    refers_to = F.when(
        F.col("original") != F.struct("page_id", "url"), F.col("original")
    ).alias("original")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition, to_uri(spark, f"{folder}/warc"), date, file_bytes
    )
    captures = map_rows(
        joined.select("page_id", "url", "payload", refers_to),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    captures.write.parquet(f"{folder}/captures")
    return read_captures(spark, folder)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's manifest: each record's `page_id`, `url`, `file`, `offset` and `length`.

    Files not listed in the manifest are orphans from failed task attempts and aren't part of the archive.
    """
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/captures")


def scan_captures(spark: SparkSession, path: str) -> DataFrame:
    """Build a manifest for indexing and reading external WARC files. Each record must be its own gzip member."""
    files = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc.gz")
    return map_rows(
        files.select("_metadata.file_path"), _scan_partition, _MANIFEST_SCHEMA
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Fetch the record at each `file`, `offset` and `length` with a range read, returning `RECORD_SCHEMA` rows.

    Adjacent records are read by the same task in file order. The partition count is fixed because the size of the
    location rows doesn't reflect the size of the records.
    """
    offset_bucket = F.expr(f"offset DIV {_OFFSET_BUCKET_BYTES}")
    partitioned = locations.select(*MemberLocation._fields).repartition(
        get_shuffle_partitions(locations.sparkSession), "file", offset_bucket
    )
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"), _read, RECORD_SCHEMA
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response with the same digest, or null if `records` has no match."""
    records = stage(records)
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = stage(
        referenced.select("payload_digest", "payload").dropDuplicates(
            ["payload_digest"]
        )
    )
    return responses.unionByName(
        join_lookups(
            revisits.drop("payload"), payloads, spread_by="page_id", how="left"
        )
    )


def url_or_default(column: str = "url") -> Column:
    """Return the URL column as a string, replacing nulls with `UNKNOWN_URL`."""
    return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN_URL))


def _write_partition(
    folder_uri: str, date: str, file_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    with MemberWriter(folder_uri, ".warc.gz", file_bytes) as writer:
        for page_id, url, payload, original in pages:
            record = format_record(
                Capture(page_id, url), payload, date, original and Capture(**original)
            )
            yield page_id, url, *writer.append(record)


def _scan_partition(files: Iterator[tuple]) -> Iterator[tuple]:
    for (uri,) in files:
        for location, head in iter_members(uri, _HEAD_BYTES):
            if capture := parse_capture(head):
                yield *capture, *location


def _read(locations: Iterator[tuple]) -> Iterator[tuple]:
    with MemberReader() as reader:
        for location in locations:
            yield parse_record(reader.read(MemberLocation(*location)))
