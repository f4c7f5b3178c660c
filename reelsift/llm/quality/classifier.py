"""Train a factorization machine on labelled documents and use it to score corpus quality."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat_ws,
    lit,
    log2,
    rint,
    signum,
    size,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from reelsift.functions.arrays import (
    as_matrix,
    iter_rows,
    to_list_column,
    ragged_column,
)
from reelsift.functions.hashing import hash_bucket, seeded_generator
from reelsift.llm.batches import slice_by_text_bytes
from reelsift.llm.quality.features import (
    NUM_STATISTICS,
    extract_document_features,
    feature_count,
)
from reelsift.llm.quality.machine import FactorizationMachine, SparseRow
from reelsift.scaling.sampling import sample_exactly
from reelsift.scaling.sizes import fit_partitions_to_source
from reelsift.schema import SEED, require_positive
from reelsift.storage.scratch import materialize, scratch_scope

_TEXT_BYTES_PER_BATCH = 1 << 19
# Sentinel feature index for a shard's bias update.
_BIAS = -1
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters. ``max_examples`` caps the uniform sample of labelled documents.

    The sample is split into shards of about ``shard_entries`` feature values. In each of ``passes`` epochs, every
    shard trains the shared model for ``steps`` mini-batches of ``batch_size`` rows, and the updates are averaged.
    """

    max_examples: int = 50_000
    word_slots: int = 1 << 16
    rank: int = 8
    passes: int = 3
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.2
    penalty: float = 0.01
    shard_entries: int = 2_000_000
    seed: int = SEED

    def __post_init__(self):
        require_positive(
            **{
                name: value
                for name, value in vars(self).items()
                if name not in ("penalty", "seed")
            }
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorization machine and the names of its input columns."""

    machine: FactorizationMachine
    text_column: str
    metadata_columns: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        metadata_columns: Sequence[str] = (),
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Train on documents with a label between 0 and 1 to predict the probability of label 1.

        Numeric metadata columns are bucketed by order of magnitude, others are categorical, and null is its own
        category. Null labels and labels with no matching document are ignored; multiple labels per id are averaged.
        With no labelled documents, every score is 0.5. The result is independent of row order and partitioning.
        """
        ids = documents.select(col(id_column).alias("id"))
        targets = labels.select(id_column, col(label_column).cast("double")).toDF(
            "id", "label"
        )
        targets = (
            targets.filter("label BETWEEN 0 AND 1")
            .groupBy("id")
            .agg(avg("label").alias("label"))
        )
        with scratch_scope():
            targets = materialize(
                fit_partitions_to_source(targets.join(ids, "id", "left_semi"), ids)
            )
            sample = broadcast(
                sample_exactly(targets, ["id"], settings.max_examples, settings.seed)
            )
            inputs = documents.select(
                col(id_column).alias("id"),
                *_input_columns(documents, text_column, metadata_columns),
            )
            examples = materialize(
                _with_features(inputs.join(sample, "id"), settings.word_slots)
            )
            return cls(_train(examples, settings), text_column, tuple(metadata_columns))

    def score(self, documents: DataFrame) -> Column:
        """Return a column with the probability of label 1 for each full text. Null text is scored as empty."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            astuple(self.machine)
        )
        word_slots = len(self.machine.table) - feature_count(0)

        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = FactorizationMachine(*broadcast_model.value)
            slices = slice_by_text_bytes(texts, _TEXT_BYTES_PER_BATCH)
            scores = [
                model.probabilities(_features(texts[rows], metadata[rows], word_slots))
                for rows in slices
            ]
            return pa.array(np.concatenate([[], *scores]))

        return arrow_udf(score, "double")(
            *_input_columns(documents, self.text_column, self.metadata_columns)
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving duplicates and all columns."""
        return documents.filter(self.score(documents) >= threshold)


def _input_columns(
    documents: DataFrame, text_column: str, metadata_columns: Sequence[str]
) -> list[Column]:
    def encode_metadata(name: str) -> Column:
        value = col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        return concat_ws("=", lit(name), value.cast("string"))

    metadata_tokens = array(*map(encode_metadata, metadata_columns)).cast(
        "array<string>"
    )
    return [
        col(text_column).cast("binary").alias("text"),
        metadata_tokens.alias("metadata"),
    ]


def _features(texts: pa.Array, metadata: pa.Array, word_slots: int) -> list[SparseRow]:
    pairs = zip(texts.to_pylist(), metadata.to_pylist())
    return [
        extract_document_features(text or b"", metadata_tokens, word_slots)
        for text, metadata_tokens in pairs
    ]


def _with_features(examples: DataFrame, word_slots: int) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_text_bytes(batch["text"])):
                indices, values = map(
                    ragged_column,
                    zip(*_features(chunk["text"], chunk["metadata"], word_slots)),
                )
                yield pa.record_batch(
                    {
                        "lot": chunk["lot"],
                        "label": chunk["label"],
                        "slots": indices,
                        "values": values,
                    }
                )

    rows = examples.select(
        xxhash64("id", "text", "metadata").alias("lot"), "label", "text", "metadata"
    )
    return rows.mapInArrow(
        extract_features,
        "lot bigint, label double, slots array<int>, values array<float>",
    )


def _train(examples: DataFrame, settings: QualitySettings) -> FactorizationMachine:
    # Standardize statistics against positive examples only, so low-quality documents become outliers.
    statistics = [
        when(col("label") >= 0.5, col("values")[i]) for i in range(NUM_STATISTICS)
    ]
    # Round away floating-point differences caused by summation order.
    moments = [
        array(*(zeroifnull(F.round(agg(value), 6)) for value in statistics))
        for agg in (avg, stddev_pop)
    ]
    totals = F.count("*"), F.sum("label"), F.sum(size("values"))
    count, label_sum, num_entries, means, stddevs = examples.agg(
        *totals, *moments
    ).first()
    params = np.zeros(
        (feature_count(settings.word_slots), 1 + settings.rank), np.float32
    )
    if not count:
        return FactorizationMachine(
            0.0, params, np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)
        )

    params[:, 1:] = seeded_generator(settings.seed, "factors").normal(
        0, 0.01, params[:, 1:].shape
    )
    prior_log_odds = math.log((label_sum + 1) / (count - label_sum + 1))
    model = FactorizationMachine(
        prior_log_odds, params, np.array(means), np.maximum(stddevs, _MIN_STDDEV)
    )
    num_shards = math.ceil(num_entries / settings.shard_entries)
    sharded = examples.withColumn(
        "shard", hash_bucket("lot", num_shards)
    ).repartitionById(num_shards, "shard")
    for epoch in range(settings.passes):
        model = _train_epoch(sharded, count, model, settings, epoch)
    return model


def _train_epoch(
    examples: DataFrame,
    count: int,
    model: FactorizationMachine,
    settings: QualitySettings,
    epoch: int,
) -> FactorizationMachine:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        rows = [row[1:] for row in iter_rows([shard], "lot", "slots", "values")]
        rng = seeded_generator(
            settings.seed, "batches", epoch, shard["shard"][0].as_py()
        )
        batches = np.resize(
            rng.permutation(len(rows)), (settings.steps, settings.batch_size)
        )
        local = model.trained(
            rows,
            shard["label"].to_numpy(),
            batches,
            settings.learning_rate,
            settings.penalty,
        )
        updated_indices = np.flatnonzero((local.table != model.table).any(axis=1))
        deltas = np.vstack(
            [
                (local.table - model.table)[updated_indices],
                [local.bias - model.bias] * (1 + settings.rank),
            ]
        )
        return pa.table(
            {
                "slot": np.append(updated_indices, _BIAS),
                "change": to_list_column(deltas * len(rows) / count),
            }
        )

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard, "slot bigint, change array<double>"
    )
    totals = array(*(F.sum(col("change")[i]) for i in range(1 + settings.rank)))
    merged = (
        deltas.groupBy("slot").agg(totals.alias("change")).toArrow().sort_by("slot")
    )
    indices = merged["slot"].to_numpy()
    delta = as_matrix(merged["change"])
    params = model.table.copy()
    params[indices[1:]] += delta[1:]
    return replace(
        model, bias=float(np.float32(model.bias + delta[0, 0])), table=params
    )
