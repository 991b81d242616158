"""Write web pages as WARC archives, and read archives back with their segments reassembled.

A long response is split into a first record and continuation records, which may be in different
files. The reader groups them by origin ID, sorts them by segment number, validates their total
length and decodes the chunked transfer encoding. Only segmented records are shuffled.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.batches import SLICE_SIZE, map_values
from threatlens.llm.warc_format import (
    format_record,
    encode_chunked,
    http_payload,
    parse_records,
)
from threatlens.operators.lookup import Lookup
from threatlens.operators.tasks import ships_with_task
from threatlens.sources.workspace import materialize

MIN_REVISIT_BYTES = 100
CHUNK_BYTES = 8 * 2**10

# Together these limit a file to 64 MiB before compression, since readers load it into memory.
SEGMENT_BYTES = 32 * 2**10
RECORDS_PER_FILE = 2048

# Files named *.gz above this size are streamed instead of loaded into memory.
MAX_WHOLE_FILE_BYTES = 64 * 2**20

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")

# Maps each parsed column to its source header. Page-ID is specific to this library.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_SEGMENT_COLUMNS = ("origin_id", "segment", "total_length")
_PARSED_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_HEADER_COLUMNS, "file", "error"], pa.string()),
        "block": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new directory of archives, gzipped per record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest ID
    (nulls last) become response records and the rest become revisit records. A duplicate row is thus
    written twice, identically. Null HTML becomes an empty payload, a null ID or URL omits the header,
    and other columns are ignored. Empty input produces a directory with no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = (
        pages.select(
            "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("capture", F.struct("page_id", "digest"))
    )
    candidates = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("n_pages")
    )
    revisits = (
        Lookup(originals.filter("n_pages > 1"), size="n_pages")
        .join(candidates, ["digest"], spread_by="page_id")
        .filter("page_id IS DISTINCT FROM original_id")
        .select(F.struct("page_id", "digest").alias("capture"), "original_id")
        .distinct()
    )
    response_payload = F.when(F.isnull("original_id"), F.col("payload")).alias(
        "payload"
    )
    annotated = Lookup(revisits).join(captures, ["capture"], "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = annotated.select(
        "page_id", "url", "digest", "original_id", response_payload
    ).mapInArrow(
        _WarcRecordBuilder(date, segment_bytes, chunk_bytes).write, "member binary"
    )
    # The text writer copies bytes unchanged, on any file system, and commits only the files of successful tasks.
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(output_dir, lineSep="\0")


def read_warc(
    spark: SparkSession, location: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC archives, returning one row per reassembled record.

    ``payload`` is the body of an HTTP message, the block of any other record, and null for a revisit.
    Corrupt records have a null payload and an ``error``: ``missing_segment``, ``conflicting_segments``,
    ``length_mismatch``, ``bad_framing``, or ``damaged_archive`` for the unreadable remainder of a file.
    Duplicate records are preserved, while continuation records are deduplicated.

    Files named ``*.gz`` may be any size. Above ``max_whole_file_bytes`` Spark decompresses them as a
    stream, in which case a decompression error fails the job. Any other file must fit in a task's memory.
    """
    chunks = _read_file_chunks(spark, location, max_whole_file_bytes)
    records = chunks.mapInArrow(
        _parse_files,
        ", ".join(f"{field.name} {field.type}" for field in _PARSED_SCHEMA),
    )
    numeric_columns = {
        name: F.col(name).try_cast("bigint")
        for name in ("page_id", "segment", "total_length")
    }
    records = records.withColumns(numeric_columns)

    # Parsing the files once per branch is cheaper than persisting or shuffling all the unsegmented records.
    unsegmented = records.filter("segment IS NULL").drop(*_SEGMENT_COLUMNS)
    combined = unsegmented.unionByName(
        _reassemble_segments(records.filter("segment IS NOT NULL"))
    )

    has_payload = F.isnull("error") & ~F.col("record_type").eqNullSafe("revisit")
    is_http = F.coalesce(
        F.lower("content_type").startswith("application/http"), F.lit(False)
    )
    with_plain = combined.withColumn(
        "plain", F.when(has_payload & ~is_http, F.col("block"))
    )
    decoded = map_values(
        with_plain,
        F.when(has_payload & is_http, F.col("block")),
        _extract_http_bodies,
        "body binary",
        drop=["block"],
    )
    framing_error = F.when(has_payload & is_http & F.isnull("body"), "bad_framing")
    output_columns = {
        "payload": F.coalesce("body", "plain"),
        "error": F.coalesce("error", framing_error),
    }
    return decoded.withColumns(output_columns).drop("body", "plain")


def payload_index(records: DataFrame) -> DataFrame:
    """Compute the length and SHA-256 of each record's payload, resolving revisits to their response.

    ``refers_to`` is the page ID of that response. If the response is missing, ``error`` reports it.
    """
    stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    with_stats = materialize(
        records.withColumns(stats).drop("payload", "file", "date", "content_type")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = with_stats.filter(is_revisit).drop(*stats)

    responses = (
        with_stats.filter("payload_digest IS NOT NULL")
        .select(
            F.col("record_id").alias("refers_to_record"),
            F.col("page_id").alias("refers_to"),
            *stats,
        )
        .join(
            revisits.select("refers_to_record").distinct(), "refers_to_record", "semi"
        )
        .groupBy("refers_to_record")
        .agg(F.min(F.struct("refers_to", *stats)).alias("response"))
        .select("refers_to_record", "response.*")
    )
    resolved = Lookup(responses).join(
        revisits, ["refers_to_record"], "left", spread_by="record_id"
    )
    missing_response_error = F.when(F.isnull("payload_digest"), "missing_response")
    resolved = resolved.withColumn("error", F.coalesce("error", missing_response_error))
    return with_stats.filter(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments by origin ID. Deduplication limits each group to one copy of the record's bytes."""
    metadata_cols = [
        name
        for name in segments.columns
        if name not in (*_SEGMENT_COLUMNS, "record_id", "error", "block")
    ]
    is_first = F.col("segment") == 1
    grouped = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.min(F.when(is_first, F.struct(*metadata_cols))).alias("head"),
        F.count_if(is_first).alias("n_heads"),
        F.max("total_length").alias("total_length"),
        F.sort_array(
            F.collect_set(
                F.struct("segment", F.col("block").cast("string").alias("block"))
            )
        ).alias("parts"),
    )
    return (
        grouped.withColumn("block", F.array_join("parts.block", "").cast("binary"))
        .withColumn(
            "error",
            _segment_error(
                F.col("parts.segment"), F.length("block"), F.col("total_length")
            ),
        )
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.greatest("n_heads", F.lit(1))))
        )
        .select("record_id", "head.*", "error", "block")
    )


def _segment_error(
    segment_numbers: Column, length: Column, total_length: Column
) -> Column:
    is_contiguous = (F.array_min(segment_numbers) == 1) & (
        F.array_max(segment_numbers) == F.size(segment_numbers)
    )
    return (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size(segment_numbers),
            "conflicting_segments",
        )
        .when(~is_contiguous | F.isnull(total_length), "missing_segment")
        .when(length != total_length, "length_mismatch")
    )


@ships_with_task
@dataclass
class _WarcRecordBuilder:
    """Serializes captured pages as WARC records."""

    date: str
    segment_bytes: int
    chunk_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize each record without its trailing zero byte, which the writer restores as the line separator.

        A gzip member ends with the most significant byte of its length. If that is nonzero, append an empty member.
        """
        pages = (
            page
            for batch in batches
            for page in zip(*(column.to_pylist() for column in batch.columns))
        )
        members = (member for page in pages for member in self._records(*page))
        lines = (
            ((member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1],)
            for member in members
        )
        return _batch_rows(lines, pa.schema({"member": pa.binary()}))

    def _records(
        self,
        page_id: int | None,
        url: str | None,
        digest: str,
        original_id: int | None,
        payload: bytes | None,
    ) -> Iterator[bytes]:
        def build_record_id(page: int | None, segment: int = 1) -> str:
            return (
                f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}:{digest}:{segment}').urn}>"
            )

        def build_headers(record_type: str, segment: int = 1) -> dict[str, object]:
            id_headers = {
                "WARC-Type": record_type,
                "WARC-Record-ID": build_record_id(page_id, segment),
            }
            return id_headers | {"WARC-Date": self.date, "WARC-Target-URI": url}

        content_headers = {
            "Page-ID": page_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original_id is not None:
            revisit_headers = {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": build_record_id(original_id),
            }
            yield format_record(
                build_headers("revisit") | content_headers | revisit_headers, _HTTP_HEAD
            )
            return

        block = _HTTP_HEAD + encode_chunked(payload, self.chunk_bytes)
        offsets = range(0, len(block), self.segment_bytes)
        headers = (
            build_headers("response")
            | content_headers
            | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None}
        )
        yield format_record(headers, block[: self.segment_bytes])
        for number, start in enumerate(offsets[1:], 2):
            segment = {
                "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": (
                    len(block) if number == len(offsets) else None
                ),
            }
            yield format_record(
                build_headers("continuation", number) | segment,
                block[start : start + self.segment_bytes],
            )


def _read_file_chunks(
    spark: SparkSession, location: str, max_whole_file_bytes: int
) -> DataFrame:
    """Read files as rows of ``path`` and ``piece``: one row per file, or one per chunk for streamed files.

    Spark never splits a gzipped file, so its chunks reach a single task in order. The delimiter is a
    carriage return, which appears in every record but in few pages. It is prepended to each chunk
    rather than appended, because the last chunk has no trailing delimiter.
    """
    path = F.col("_metadata.file_path").alias("path")
    is_streamed = F.col("_metadata.file_name").endswith(".gz") & (
        F.col("_metadata.file_size") > max_whole_file_bytes
    )
    whole_files = spark.read.format("binaryFile").load(location).filter(~is_streamed)
    streamed_files = spark.read.text(location, lineSep="\r").filter(is_streamed)
    chunk = F.concat(F.lit(b"\r"), F.col("value").cast("binary"))
    return whole_files.select(path, F.col("content").alias("piece")).union(
        streamed_files.select(path, chunk)
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parse_file(path: str, chunks: Iterable[bytes]) -> Iterator[tuple]:
        try:
            for headers, block in parse_records(chunks):
                yield *map(headers.get, _HEADER_COLUMNS.values()), path, None, block
        except ValueError:
            yield *(None for _ in _HEADER_COLUMNS), path, "damaged_archive", b""

    files = groupby(
        (chunk for batch in batches for chunk in _concat_chunks_by_file(batch)),
        key=itemgetter(0),
    )
    return _batch_rows(
        (
            row
            for path, group in files
            for row in parse_file(path, map(itemgetter(1), group))
        ),
        _PARSED_SCHEMA,
    )


def _concat_chunks_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Return each file path in the batch with its concatenated chunks."""
    runs = pc.run_end_encode(batch["path"])
    chunks = batch["piece"]
    by_file = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], chunks)
    concatenated = (
        chunks
        if len(by_file) == len(chunks)
        else pc.binary_join(by_file, pa.scalar(b"", chunks.type))
    )
    return (
        (path.as_py(), chunk.as_py()) for path, chunk in zip(runs.values, concatenated)
    )


def _extract_http_bodies(responses: pa.Array) -> list[pa.Array]:
    bodies = (
        None if response is None else http_payload(response)
        for response in responses.to_pylist()
    )
    return [pa.array(bodies, pa.binary())]


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of bounded size. Row size is estimated from the last field, which dominates it."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1])
        if n_bytes >= SLICE_SIZE or len(buffer) >= RECORDS_PER_FILE:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
