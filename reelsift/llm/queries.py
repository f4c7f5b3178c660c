"""Run each corpus operator with its production settings on a directory of ``NAME.parquet`` tables.

The tables are ``documents`` (doc_id, text, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding, label). Tokenizer files are read from ``tokenizer_dir``, which
defaults to the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from reelsift.llm.batches import set_default_batch_size
from reelsift.llm.html.main_text import extract_main_text
from reelsift.llm.one_bit_search import OneBitIndex
from reelsift.llm.packing.documents import ids_checksum, pack_documents
from reelsift.llm.quality.classifier import QualityClassifier
from reelsift.llm.range_join import find_near_duplicate_vectors
from reelsift.llm.secret_rules import BASE_RULES
from reelsift.llm.secret_scan import scan_secrets
from reelsift.llm.simhash import find_near_duplicate_groups
from reelsift.llm.tokens.piece_codec import PieceCodec
from reelsift.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from reelsift.llm.warc.files import read_archives
from reelsift.llm.warc.revisits import resolve_revisits, write_deduplicated
from reelsift.scaling.sizes import repartition_if_one_row_group
from reelsift.storage.files import is_folder
from reelsift.storage.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
MIN_QUALITY = 0.3
SHINGLE_WORDS = MAX_BIT_DISTANCE = 3
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids, verified against the reference library and by round-trip decoding."""
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return codec.encode_verified(
        _read_repartitioned(spark, data_dir, "documents", "doc_id")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    archive_dir = output_dir or scratch_folder(spark, "archives")
    write_deduplicated(read_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    documents = _read_repartitioned(spark, data_dir, "documents", "doc_id")
    chunks = pack_documents(
        documents,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return (
        chunks.withColumn("ids", ids_checksum())
        .withColumnRenamed("ids", "ids_crc32")
        .drop("is_whole")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, plus counts and a digest for the three base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents"), ledger_path).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    documents = _read_repartitioned(spark, data_dir, "documents", "doc_id")
    score = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    pages = _read_repartitioned(spark, data_dir, "pages", "page_id")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and cosine similarity of at least 0.98, and flag one per group to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98, label_column="label"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple] = URL_RULES
) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(rules, RULE_SCHEMA)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = _read_repartitioned(spark, data_dir, "documents", "doc_id")
    groups = find_near_duplicate_groups(documents, MAX_BIT_DISTANCE, SHINGLE_WORDS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train the classifier on text and ``n_chars``, holding out a fifth of the labels for evaluation."""
    return QualityClassifier.fit(
        documents, labels.filter(~_is_held_out()), metadata_columns=["n_chars"]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    set_default_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or Path(os.environ['TOKENIZER_DIR']).absolute().as_uri()}/{name}"


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, id_column: str
) -> DataFrame:
    """Read a table, repartitioning a single small file so expensive per-row work can use more than one core."""
    df = read_table(spark, data_dir, name)
    return (
        df
        if is_folder(spark, f"{data_dir}/{name}.parquet")
        else repartition_if_one_row_group(df, id_column)
    )
