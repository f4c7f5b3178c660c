"""Read and write ``.warc.gz`` files using Spark's built-in text data source.

This provides support for all of Spark's file systems, task commits that tolerate executor loss, and
streaming reads: a task holds one batch of records in memory regardless of the compressed archive's size.
"""

import gzip
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.llm.batches import slice_by_text_bytes
from reelsift.llm.warc import records
from reelsift.schema import InvalidDataError
from reelsift.storage.files import list_folder, rename_no_overwrite, require_path

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_SEPARATOR = b"WARC/"
_BATCH_BYTES = 4 << 20


def write_archives(
    captures: DataFrame, output_dir: str, date: str, compression_level: int
) -> None:
    """Write one archive per partition to a new directory, with each record as a separate gzip member.

    The columns of ``captures`` must match the parameters of ``records.build_capture_record``.
    """

    def compress_record(record: bytes) -> bytes:
        # The text writer terminates each row with a NUL byte, so drop the member's own trailing NUL.
        # A member holding 16 MiB or more may not end in NUL, in which case append an empty member that does.
        compressed = gzip.compress(record, compression_level, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = [
            compress_record(
                records.build_warcinfo_record(
                    f"{output_dir}/{TaskContext.get().partitionId()}", date
                )
            )
        ]
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["payload"]):
                members += (
                    compress_record(records.build_capture_record(**row))
                    for row in batch[row_slice].to_pylist()
                )
                yield pa.record_batch({"member": members})
                members = []

    members = captures.mapInArrow(serialize_partition, "member binary")
    members.select(col("member").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in list_folder(captures.sparkSession, output_dir):
        if name.endswith(".txt"):
            archive_name = name.removesuffix(".txt") + ".warc.gz"
            rename_no_overwrite(
                captures.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{archive_name}",
            )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a ``.warc.gz`` or ``.warc`` file, or recursively from a directory.

    Columns: ``archive``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``payload_digest``
    (unprefixed base32 SHA-1), ``http_head``, and for responses ``payload_bytes`` and ``payload``. A corrupt
    archive or a payload SHA-1 mismatch fails the job with an error that names the archive.
    """
    require_path(spark, path)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice].to_pydict()
            for batch in batches
            for row_slice in slice_by_text_bytes(batch["chunk"])
        )
        lines = (
            line
            for sub_batch in sub_batches
            for line in zip(sub_batch["archive"], sub_batch["chunk"])
        )
        rows, buffered_bytes = [], 0
        for archive, archive_lines in groupby(lines, itemgetter(0)):
            for fields, block in records.parse_records(
                _restore_separators(map(itemgetter(1), archive_lines)), archive
            ):
                if fields.get("warc-type") in (records.RESPONSE, records.REVISIT):
                    rows.append(_record_to_row(archive, fields, block, with_payloads))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def read_chunks(pattern: str, **options: str | bool) -> DataFrame:
        text_df = spark.read.text(
            path, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return text_df.selectExpr(
            "_metadata.file_path AS archive", "binary(value) AS chunk"
        )

    # Gzip files are not splittable, so their chunks reach one task in order. Uncompressed files must be read whole.
    chunks = read_chunks("*.warc.gz", lineSep=_SEPARATOR.decode()).union(
        read_chunks("*.warc", wholetext=True)
    )
    return chunks.mapInArrow(parse_partition, from_arrow_schema(_RECORD_SCHEMA))


def _restore_separators(chunks: Iterable[bytes]) -> Iterator[bytes]:
    return (_SEPARATOR + chunk if i else chunk for i, chunk in enumerate(chunks))


def _record_to_row(
    archive: str, fields: dict[str, str], block: bytes, with_payload: bool
) -> dict:
    http_head, payload = records.split_http(block)
    page_id = fields.get(records.PAGE_ID_FIELD.lower())
    declared_digest = fields.get("warc-payload-digest", "")
    algorithm, _, digest = declared_digest.upper().partition(":")
    row = {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest if algorithm == "SHA1" and len(digest) == 32 else None,
        "http_head": http_head or None,
    }
    if row["record_type"] == records.REVISIT:
        return row
    digest = records.sha1_base32(payload)
    if row["payload_digest"] not in (None, digest):
        raise InvalidDataError(
            f"{archive}: the payload of {row['record_id']} does not match its digest"
        )
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
