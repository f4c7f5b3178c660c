import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from reelsift.llm import queries
from reelsift.llm.quality.classifier import QualityClassifier, QualitySettings
from reelsift.llm.quality.features import (
    NUM_STATISTICS,
    extract_document_features,
    feature_count,
)
from reelsift.llm.quality.machine import FactorizationMachine
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    read_table_rows,
    tables_dir,
    with_conflicting_columns,
)
from tests.support import frame, rows

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_SETTINGS = QualitySettings(word_slots=512, passes=2, steps=150)


def scores(classifier: QualityClassifier, documents) -> list[float]:
    return [
        score
        for _, score in rows(documents.select("doc_id", classifier.score(documents)))
    ]


def test_linear_time_score_matches_pairwise_sum():
    weights = (
        np.random.default_rng(0)
        .normal(0, 0.2, (feature_count(64), 5))
        .astype(np.float32)
    )
    model = FactorizationMachine(
        0.3, weights, np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)
    )
    examples = [
        extract_document_features(text, ["kind=a"], 64)
        for text in (b"", generate_text(1, 30).encode())
    ]
    for example, probability in zip(examples, model.probabilities(examples)):
        indices, values, _ = model.inputs([example])
        terms = weights[indices] * values
        log_odds = (
            0.3
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_quality_scores_predicts_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows("labels", "sf0.01")
    }
    scored = queries.quality_scores(spark, tables_dir("sf0.01")).collect()
    assert len(scored) == len(read_table_rows("documents", "sf0.01"))
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    documents, labels = (
        queries.read_table(spark, tables_dir(), name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    actual = scores(
        queries.fit_quality_classifier(documents.repartition(3), flipped_labels),
        documents,
    )
    assert actual == pytest.approx(
        scores(queries.fit_quality_classifier(documents, labels), documents), abs=1e-5
    )


def test_sharded_training_learns_nonlinear_word_metadata_interaction(spark):
    records = [
        (i, ("left", "side")[i % 2], ("news", "code")[i // 2 % 2]) for i in range(400)
    ]
    documents = frame(spark, f"{DOCUMENTS_SCHEMA}, kind string", *records)
    expected = [(i + i // 2) % 2 for i in range(400)]
    labels = frame(spark, LABELS_SCHEMA, *enumerate(expected))
    settings = replace(SMALL_SETTINGS, max_examples=300, shard_entries=2000)
    classifier = QualityClassifier.fit(
        documents, labels, metadata_columns=["kind"], settings=settings
    )
    assert scores(classifier, documents) == pytest.approx(expected, abs=0.2)


def test_training_and_scoring_handle_edge_case_rows(spark):
    # The low-quality documents are synthetic test data.
    records = [
        (
            i,
            (
                generate_text(i, 50)
                if i % 3
                else generate_text(i, 50).replace(" ", "$$$ ")
            ),
            i,
        )
        for i in range(60)
    ]
    records += [
        (60, None, None),
        (61, "", None),
        (62, generate_text(0, 100_000), -1),
        (None, generate_text(1, 50), 1),
        records[1],
    ]
    documents = with_conflicting_columns(
        frame(spark, f"{DOCUMENTS_SCHEMA}, n_chars int", *records)
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        *((i, int(i % 3 > 0)) for i in range(61)),
        (1, 1),
        (61, None),
        (None, 0),
        (999, 0),
    )
    classifier = QualityClassifier.fit(
        documents, labels, metadata_columns=["n_chars"], settings=SMALL_SETTINGS
    )
    filtered_df = classifier.keep(documents, 0.3)
    assert filtered_df.dtypes == documents.dtypes
    assert [doc_id for (doc_id,) in rows(filtered_df, "doc_id")] == [
        1,
        *(i for i in range(60) if i % 3),
        62,
        None,
    ]


def test_scores_default_to_one_half_without_labels(spark):
    documents = frame(spark, DOCUMENTS_SCHEMA, (1, "text"), (2, None))
    assert scores(
        QualityClassifier.fit(documents, frame(spark, LABELS_SCHEMA)), documents
    ) == [0.5, 0.5]
