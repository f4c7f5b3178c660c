"""Build training sequences from raw documents: filter by quality, deduplicate, redact secrets and pack.

Each stage takes a SparkSession, the previous stage's output and the input data directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reelsift.llm import queries
from reelsift.llm.packing.documents import assemble_sequences, pack_documents
from reelsift.llm.secret_scan import REDACTED, redact_secrets
from reelsift.llm.simhash import drop_near_duplicates
from reelsift.session import build_session
from reelsift.storage.scratch import frees_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled subset of ``docs`` and filter out low-quality documents.

    Null text is scored as empty, and duplicate rows are kept or dropped together. If no document
    is labelled, all rows are kept.
    """
    classifier = queries.fit_quality_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return classifier.keep(docs, queries.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near duplicates.

    Null and blank texts form one group, identical rows are deduplicated, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs, queries.MAX_BIT_DISTANCE, queries.SHINGLE_WORDS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Keeps all rows and preserves nulls."""
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into token id sequences, tracking each segment's document. Null text is treated as empty."""
    segments = pack_documents(
        docs,
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        queries.SEQUENCE_TOKENS,
    )
    return assemble_sequences(segments, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frees_scratch(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
