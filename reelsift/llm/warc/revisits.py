"""Deduplicate WARC payloads with revisit records, and resolve revisits back to their payloads.

Only headers are shuffled by digest, and they are partially aggregated first, so even a payload shared by a
third of all pages costs one shuffled row per task.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from reelsift.llm.warc.files import read_archives, write_archives
from reelsift.llm.warc.records import RESPONSE, REVISIT
from reelsift.scaling.joins import join_lookup, join_wide
from reelsift.schema import InvalidDataError
from reelsift.storage.scratch import materialize

_DEFAULT_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def write_deduplicated(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date_column: str | None = None,
    http_head_column: str | None = None,
    compression_level: int = 4,
) -> None:
    """Write one WARC record per row to ``.warc.gz`` files in ``folder``, which must not exist yet.

    Among rows with identical payloads of at least ``min_payload_bytes``, the row with the largest id is written
    as a response and the rest as revisits. Smaller payloads are always written as responses. Payloads may be
    binary or text, which is encoded as UTF-8. Dates are ISO 8601 strings and default to the current time; HTTP
    headers default to a plain 200 response.

    Null payloads are written as empty, and null URLs as ``about:blank``. Rows with a null id and duplicates of a
    response row are always written as responses. Empty input produces a folder with no records. Other columns
    are ignored.
    """
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    default_http_headers = format_string(_DEFAULT_HTTP_HEADERS, length(payload)).cast(
        "binary"
    )
    captures = pages.select(
        col(id_column).cast("long").alias("id"),
        col(url_column).alias("url"),
        coalesce(date_column or lit(None), lit(now)).alias("date"),
        unhex(sha1(payload)).alias("digest"),
        coalesce(http_head_column or lit(None), default_http_headers).alias(
            "http_head"
        ),
        payload.alias("payload"),
    )
    capture = struct("id", "url", "date")

    headers = materialize(
        captures.filter(length("payload") >= min_payload_bytes).drop("payload")
    )
    originals = headers.groupBy("digest").agg(
        F.max(capture).alias("original"), count("*").alias("copies")
    )
    revisits = join_lookup(
        headers, originals.filter("copies > 1").drop("copies"), "digest"
    )
    revisits = materialize(revisits.filter("id != original.id"))

    responses = join_wide(
        captures, revisits.select("id", "digest"), ["id", "digest"], "left_anti"
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    records = records.select(
        capture.alias("capture"), "digest", "http_head", "payload", "original"
    )
    write_archives(records, folder, now, compression_level)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the ``read_archives`` records with each revisit joined to its response on payload digest.

    Each revisit gets the response's ``payload_bytes`` and ``payload``, its page id as ``refers_to`` and its
    record id as ``refers_to_record``. If several responses match, the one with the largest page id is used. If
    none match, all four columns are null.
    """
    records = materialize(records)
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    original = F.max(struct("page_id", "record_id", "payload_bytes", "payload")).alias(
        "original"
    )
    referenced = join_lookup(
        responses,
        revisits.select("payload_digest").distinct(),
        "payload_digest",
        "left_semi",
    )
    resolved = join_lookup(
        revisits,
        referenced.groupBy("payload_digest").agg(original),
        "payload_digest",
        "left",
    )
    resolved_cols = {
        "payload_bytes": col("original.payload_bytes"),
        "payload": col("original.payload"),
        "refers_to": col("original.page_id"),
        "refers_to_record": col("original.record_id"),
    }
    return responses.unionByName(
        resolved.withColumns(resolved_cols).drop("original"), allowMissingColumns=True
    )


def rewrite_archives(
    spark: SparkSession, source: str, folder: str, min_payload_bytes: int = 0
) -> None:
    """Deduplicate existing archives (e.g. from several crawls) into new ones with regenerated WARC headers.

    URLs, dates, HTTP headers and page ids are preserved; a missing page id is derived from the record id.
    Raises ``InvalidDataError`` if a revisit has no matching response, since its payload would be lost.
    """
    captures = resolve_revisits(read_archives(spark, source))
    if orphan := captures.filter("payload_bytes IS NULL").select("record_id").first():
        raise InvalidDataError(
            f"no response under {source} holds the payload of {orphan.record_id}"
        )
    captures = captures.withColumn(
        "page_id", coalesce("page_id", xxhash64("record_id"))
    )
    column_kwargs = {
        "payload_column": "payload",
        "date_column": "date",
        "http_head_column": "http_head",
    }
    write_deduplicated(captures, folder, min_payload_bytes, **column_kwargs)
