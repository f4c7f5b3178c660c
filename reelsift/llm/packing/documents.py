"""Tokenize documents into packed pieces, and assemble the pieces into training sequences.

Each document is tokenized once. Its full windows are already complete sequences and are never shuffled;
only its tail, the remainder shorter than a window, is shuffled to be packed with other tails.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from reelsift.functions.arrays import flatten_list_column, concat_ranges
from reelsift.llm.batches import build_binary_column, flatten_binary_column
from reelsift.llm.packing.placement import assign_piece_positions
from reelsift.llm.tokens.encoder import TokenizerSpec, broadcast_encoder
from reelsift.scaling.joins import join_lookup, join_wide
from reelsift.schema import require_positive
from reelsift.storage.files import read_bytes, require_path
from reelsift.storage.scratch import materialize


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_id: int = 0,
    depth: int = 3,
    max_padding: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece.

    The columns are ``id_column``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``is_whole``, which flags pieces that fill an entire sequence.

    Each document's full text is encoded with the ``tokenizer.json``, and ``eos_id`` is appended. Every token
    belongs to exactly one piece. ``ids`` holds little-endian 16-bit integers, or 32-bit if the vocabulary requires
    it. Sequences are numbered from 0 and filled contiguously from offset 0, up to ``window`` tokens.

    Tails are packed up to ``depth`` per sequence by least squares, and the remainder greedily. A tail is split
    again only if its sequence would otherwise exceed the padding fraction ``max_padding``, so only the last
    sequence can exceed it; 1.0 disables splitting. There are about ``window ** (depth - 1) / 12`` combinations
    at depth 3, so use depth 2 for windows larger than 4,096.

    Null or empty text produces only the EOS token. Duplicate rows and rows with a null id are packed like any
    other. An empty DataFrame returns no rows. Extra columns are ignored.
    """
    require_positive(window=window, depth=depth)
    spark = documents.sparkSession
    require_path(spark, tokenizer_path)
    spec = TokenizerSpec.of_json(read_bytes(spark, tokenizer_path).decode())
    texts = documents.select(id_column, text_column).toDF("id", "text")
    pieces = materialize(_split_into_windows(texts, spec, window, eos_id))

    full_windows, num_full = _assign_full_window_ids(
        pieces.filter("is_whole").withColumnRenamed("whole_ids", "ids")
    )
    tails = pieces.filter("NOT is_whole").withColumnRenamed("tail_ids", "ids")
    positions = assign_piece_positions(
        tails.select("length", "id", "piece_id"),
        window,
        depth,
        int(max_padding * window),
    )
    tails = _split_at_sequence_boundaries(
        join_wide(tails, positions.select("piece_id", "position"), "piece_id"), window
    )

    columns = [
        col("id").alias(id_column),
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    tails = tails.withColumn("sequence_id", col("sequence_id") + num_full)
    # Using a literal for is_whole lets Spark prune one side of the union when filtering on it.
    return full_windows.select(*columns, lit(True).alias("is_whole")).union(
        tails.select(*columns, lit(False))
    )


def ids_checksum() -> Column:
    """Return the CRC-32 of each piece's token ids as little-endian int32, regardless of their stored width."""

    def compute_checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        ends = np.cumsum(lengths.to_numpy()).tolist()
        int32_ids = _to_int32_ids(ids, ends[-1])
        return pa.array(
            [zlib.crc32(int32_ids[start:end]) for start, end in zip([0, *ends], ends)],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")("ids", "length")


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``input_ids``, ``n_tokens`` and source metadata in ``pieces``.

    ``input_ids`` is padded to ``window`` unless its length is a power of two. ``n_tokens`` excludes padding.
    The offsets in ``pieces`` give the document boundaries for building an attention mask.
    """
    piece_struct = struct("offset", "length", id_column, "start", "ids")
    full_windows = pieces.filter("is_whole").select(
        "sequence_id", array(piece_struct).alias("parts")
    )
    grouped_tails = (
        pieces.filter("NOT is_whole").repartition("sequence_id").groupBy("sequence_id")
    )
    sequences = full_windows.union(
        grouped_tails.agg(sort_array(collect_list(piece_struct)))
    )

    def pad_sequences(token_ids: pa.Array, n_tokens: pa.Array) -> pa.Array:
        lengths = n_tokens.to_numpy()
        padding = np.where(lengths & (lengths - 1), window - lengths, 0)
        ids = np.insert(
            _to_int32_ids(token_ids.flatten(), lengths.sum()),
            np.repeat(np.cumsum(lengths), padding),
            pad_id,
        )
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *(lengths + padding)]), pa.int32()), ids
        )

    last_piece = element_at("parts", -1)
    return sequences.withColumn(
        "n_tokens", last_piece["offset"] + last_piece["length"]
    ).select(
        "sequence_id",
        arrow_udf(pad_sequences, "array<int>")("parts.ids", "n_tokens").alias(
            "input_ids"
        ),
        "n_tokens",
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _to_int32_ids(ids: pa.Array, count: int) -> np.ndarray:
    """Decode a binary column holding ``count`` token ids in total into a flat int32 array."""
    data, _ = flatten_binary_column(ids)
    return data.view(f"<u{len(data) // count}").astype("<i4")


def _split_into_windows(
    texts: DataFrame, spec: TokenizerSpec, window: int, eos_id: int
) -> DataFrame:
    """Tokenize texts into full windows and tails. ``window_no`` numbers the full windows in partition ``task_no``.

    Full windows and tails store token ids in separate columns, so reading one never decodes the other's ids.
    """
    load_encoder = broadcast_encoder(texts.sparkSession, spec)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, num_full_windows = load_encoder(), 0
        token_dtype = "<u2" if max(encoder.largest_id, eos_id) < 1 << 16 else "<u4"
        for batch in batches:
            for rows, token_lists in encoder.encode(batch["text"]):
                docs, (ids, offsets) = batch[rows], flatten_list_column(token_lists)
                ids = np.insert(ids.astype(token_dtype), offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // window)
                doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
                starts = concat_ranges(0, piece_counts) * window
                lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
                cumulative_windows = num_full_windows + np.cumsum(lengths == window)
                num_full_windows = cumulative_windows[-1]
                yield pa.record_batch(
                    {
                        "id": docs["id"].take(doc_idx),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_lengths[doc_idx],
                        "window_no": cumulative_windows - 1,
                        "ids": build_binary_column(
                            ids, np.append(0, np.cumsum(lengths)) * ids.itemsize
                        ),
                    }
                )

    doc_id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {doc_id_type}, start bigint, length bigint, doc_tokens bigint, window_no bigint, ids binary"
    is_whole = col("length") == window
    derived_columns = {
        "task_no": spark_partition_id(),
        "piece_id": monotonically_increasing_id(),
        "is_whole": is_whole,
        "whole_ids": when(is_whole, col("ids")),
        "tail_ids": when(~is_whole, col("ids")),
    }
    return (
        texts.mapInArrow(tokenize_and_split, schema)
        .withColumns(derived_columns)
        .drop("ids")
    )


def _assign_full_window_ids(full_windows: DataFrame) -> tuple[DataFrame, int]:
    """Return the full windows, each with its own sequence id, and their count. Collects one count per partition."""
    partitions = full_windows.groupBy("task_no").count().toArrow().sort_by("task_no")
    counts = partitions["count"].to_numpy()
    partition_offsets = pa.table(
        {"task_no": partitions["task_no"], "shift": np.cumsum(counts) - counts}
    )
    joined = join_lookup(
        full_windows,
        full_windows.sparkSession.createDataFrame(partition_offsets),
        "task_no",
    )
    position_columns = {
        "sequence_id": expr("shift + window_no"),
        "offset": lit(0).cast("long"),
    }
    return joined.withColumns(position_columns), int(counts.sum())


def _split_at_sequence_boundaries(tails: DataFrame, window: int) -> DataFrame:
    capacity = window - col("position") % window
    bytes_per_token = "(octet_length(ids) DIV length)"
    splits = array(
        struct(lit(0).alias("skip"), least("length", capacity).alias("size")),
        struct(capacity.alias("skip"), (col("length") - capacity).alias("size")),
    )
    split_columns = {
        "start": expr("start + skip"),
        "length": col("size"),
        "ids": expr(
            f"substring(ids, int(skip * {bytes_per_token} + 1), int(size * {bytes_per_token}))"
        ),
        "sequence_id": expr(f"(position + skip) DIV {window}"),
        "offset": expr(f"(position + skip) % {window}"),
    }
    return (
        tails.select("*", inline(splits)).filter("size > 0").withColumns(split_columns)
    )
