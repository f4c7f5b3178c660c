"""SentencePiece encoding and decoding as column functions. None of them requires a shuffle."""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from reelsift.functions.arrays import flatten_list_column
from reelsift.llm.tokens.encoder import TextEncoder, broadcast_encoder
from reelsift.llm.tokens.piece_model import CONTROL, UNKNOWN, PieceModel
from reelsift.schema import require_positive
from reelsift.storage.files import read_bytes, require_path


class PieceCodec:
    """Runs a SentencePiece model on the ``tokenizers`` library, using ``threads`` threads per task.

    The model file is parsed once and its tokenizer is broadcast. Set ``spark.task.cpus`` to ``threads``
    to reserve the cores.
    """

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2):
        require_positive(threads=threads)
        require_path(spark, model_path)
        content = read_bytes(spark, model_path)
        self.model = PieceModel.parse(content)
        get_encoder = broadcast_encoder(
            spark, self.model.spec(), threads=threads, frugal=False
        )
        model_broadcast = spark.sparkContext.broadcast(content)
        special_ids = self.model.ids_of(CONTROL), self.model.ids_of(UNKNOWN)[0]
        self._open = lambda: _Backend(
            get_encoder(), model_broadcast.value, *special_ids, threads
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text to token ids, without BOS or EOS. Null stays null; empty text gives an empty array."""
        create_backend = self._open

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            backend = create_backend()
            for texts in batches:
                yield from (ids for _, ids in backend.encode(texts))

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text. Null stays null.

        Control ids are skipped. Null and out-of-vocabulary ids decode as the unknown piece.
        """
        create_backend = self._open

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(create_backend().decode, batches)

        return arrow_udf(decode, "string")(ids)

    def encode_verified(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``ids``, ``n_tokens`` and the results of two checks on the full text.

        ``parity`` is true if the ``sentencepiece`` library produces the same ids. ``round_trip`` is true if the
        ids decode to the original text, which fails if the model normalizes it or it contains ``▁``.
        A null text has null ids and zero tokens, and passes both checks. Duplicate rows and null document ids
        are preserved. Empty input produces empty output, and other columns are ignored.
        """
        create_backend = self._open
        input_df = documents.select(id_column, text_column).toDF("id", "text")

        def encode_and_verify(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            backend = create_backend()
            for batch in batches:
                for row_slice, ids in backend.encode(batch["text"]):
                    texts = batch["text"][row_slice]
                    yield pa.record_batch(
                        {
                            "id": batch["id"][row_slice],
                            "ids": ids,
                            "n_tokens": ids.value_lengths()
                            .fill_null(0)
                            .cast(pa.int64()),
                            "parity": backend.has_parity(texts, ids),
                            "round_trip": pc.equal(
                                backend.decode(ids), texts
                            ).fill_null(True),
                        }
                    )

        id_type = input_df.schema["id"].dataType.simpleString()
        schema = f"id {id_type}, ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
        return input_df.mapInArrow(encode_and_verify, schema).withColumnRenamed(
            "id", id_column
        )


class _Backend:
    """Executor-side implementation of ``PieceCodec``."""

    def __init__(
        self,
        encoder: TextEncoder,
        content: bytes,
        control_ids: list[int],
        unknown_id: int,
        threads: int,
    ):
        self.encoder = encoder
        self.original = SentencePieceProcessor(model_proto=content)
        self.control_ids = control_ids
        self.unknown_id = unknown_id
        self.threads = threads

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        for row_slice, ids in self.encoder.encode(texts):
            yield row_slice, pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts[row_slice].is_null()
            )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Concatenate the cached text of each id. Lists with partial characters fall back to the tokenizer."""
        (ids, offsets), vocab_size = (
            flatten_list_column(id_lists),
            self.original.vocab_size(),
        )
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown_id).astype(
            np.int32
        )
        non_control_indices = np.flatnonzero(~np.isin(ids, self.control_ids))
        ids, offsets = ids[non_control_indices], np.searchsorted(
            non_control_indices, offsets
        ).astype(np.int32)

        surface_indices = ids.copy()
        surface_indices[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(surface_indices)), ""
        )
        fallback_ids = [
            ids[offsets[i] : offsets[i + 1]].tolist()
            for i in np.flatnonzero(texts.is_null())
        ]
        fallback_texts = self.encoder.tokenizer.decode_batch(
            fallback_ids, skip_special_tokens=False
        )
        texts = pc.replace_with_mask(
            texts, texts.is_null(), pa.array(fallback_texts, pa.string())
        )
        return pc.if_else(id_lists.is_null(), None, texts)

    def has_parity(self, texts: pa.Array, id_lists: pa.ListArray) -> list[bool]:
        expected = self.original.encode_as_numpy(
            texts.fill_null("").to_pylist(), num_threads=self.threads
        )
        ids, offsets = flatten_list_column(id_lists)
        return list(map(np.array_equal, np.split(ids, offsets[1:-1]), expected))

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded text by token id: all non-initial forms, then all start-of-text forms. Null for partial characters."""
        decode = partial(self.encoder.tokenizer.decode_batch, skip_special_tokens=False)
        initial_texts = decode(
            [[token_id] for token_id in range(self.original.vocab_size())]
        )
        prefixed_texts = decode(
            [[self.unknown_id, token_id] for token_id in range(len(initial_texts))]
        )
        surfaces = [
            text[len(initial_texts[self.unknown_id]) :] for text in prefixed_texts
        ] + initial_texts
        return pa.array(
            [None if "\N{REPLACEMENT CHARACTER}" in text else text for text in surfaces]
        )
