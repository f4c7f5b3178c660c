from collections import defaultdict

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from reelsift.llm import queries
from reelsift.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import frame, rows


def write_tables(spark, output_dir, documents: list[tuple], labels: list[tuple]) -> str:
    df = frame(spark, DOCUMENTS_SCHEMA, *documents).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(df).write.parquet(f"{output_dir}/documents.parquet")
    frame(spark, "doc_id bigint, quality int", *labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_pipeline_filters_deduplicates_and_redacts_documents(spark, tmp_path):
    # The low-quality documents and the password are synthetic test data.
    high_quality = {i: generate_text(i, 60 + 9 * i) for i in range(40)} | {
        40: generate_text(40, 30_000),
        None: generate_text(41, 80),
    }
    low_quality = {
        i: generate_text(i, 90).upper().replace(" ", "!! ") for i in range(100, 120)
    } | {120: None, 121: ""}
    duplicates = [
        (200, high_quality[3]),
        (201, f"{high_quality[40]} One more line."),
        (5, high_quality[5]),
    ]
    doc_with_secret = (
        300,
        f"{generate_text(300, 200)} password=madeup123 {generate_text(301, 200)}",
    )
    labels = [(i, int(i < 100)) for i in [*range(0, 40, 2), *range(100, 121, 2)]]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*high_quality.items(), *low_quality.items(), *duplicates, doc_with_secret],
        labels,
    )

    tokens_by_doc = defaultdict(list)
    for sequence in corpus_pipeline.run(spark, data_dir).collect():
        for piece in sequence.pieces:
            tokens_by_doc[piece.doc_id] += enumerate(
                sequence.input_ids[piece.offset :][: piece.length], piece.start
            )
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode([token for _, token in sorted(tokens)[:-1]])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == high_quality | {
        300: doc_with_secret[1].replace("password=madeup123", "[REDACTED]")
    }


def test_redaction_updates_n_chars(spark):
    # The token is synthetic test data.
    documents = frame(
        spark,
        f"{DOCUMENTS_SCHEMA}, n_chars bigint",
        (1, "a token=madeup123", 17),
        (2, None, None),
        (3, "b", 1),
    )
    assert rows(corpus_pipeline.redact(spark, documents, "")) == [
        (1, "a [REDACTED]", 12),
        (2, None, None),
        (3, "b", 1),
    ]


def test_empty_input_preserves_schema_between_stages(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [], [])
    input_df = stage_df = queries.read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == input_df.dtypes
        stage_df = materialize(stage(spark, stage_df, data_dir))
        assert stage_df.isEmpty()
