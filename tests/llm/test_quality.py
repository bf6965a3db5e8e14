"""Tests for the factorisation machine that scores document quality."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    random_text,
    with_conflicting_columns,
)
from tripwright.llm.quality import (
    NUM_STATISTICS,
    QualityModel,
    extract_features,
    fit_quality_model,
    score_quality,
)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weight_matrices = (
        rng.normal(0, 0.1, (num_rows, 5)) for num_rows in (64, NUM_STATISTICS)
    )
    model = QualityModel(
        (),
        np.zeros(NUM_STATISTICS),
        np.ones(NUM_STATISTICS),
        np.array([0.2]),
        *weight_matrices,
    )
    features = extract_features(
        pa.array(["One two two.\nThree!", "", "x"]), pa.array([[7], [8], [9]]), 64
    )
    for row_index, score in enumerate(model.evaluate(features)[0]):
        row_features = features.of_rows(np.array([row_index]))
        values = np.concatenate(
            [row_features.values, model.standardise(row_features.statistics)[0]]
        )
        terms = (
            np.vstack([model.hashed[row_features.hashed], model.dense])
            * values[:, None]
        )
        log_odds = (
            0.2
            + terms[:, 0].sum()
            + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
        )
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_nonlinear_feature_interaction(spark):
    rows = [
        (
            doc_id,
            ["cats purr", "dogs bark"][doc_id % 2],
            ["feline", "canine"][doc_id // 2 % 2],
        )
        for doc_id in range(200)
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string, forum string")
    labels = [(doc_id, int(doc_id % 2 == doc_id // 2 % 2)) for doc_id in range(200)]
    model = fit_quality_model(
        documents_df,
        make_labels_df(spark, labels[:160]),
        ["forum"],
        max_rows=120,
        max_features=300,
        steps=2000,
    )
    assert (
        sorted(
            score_quality(documents_df, model, 0.5)
            .select("doc_id", "predicted")
            .collect()
        )
        == labels
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, random_text(doc_id, 80) if doc_id % 3 else "buy!! " * 80)
        for doc_id in range(60)
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, random_text(1, 200_000)),
        (None, "buy!! " * 70),
        rows[1],
        (103, "\n\0😀\n"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows)
    )
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(40)]
        + [(1, 0), (2, None), (None, 1), (999, 0)],
    )
    scored_rows = score_quality(
        documents_df, fit_quality_model(documents_df, labels_df)
    ).collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 66 and all(0 <= row.score <= 1 for row in scored_rows)
    assert [rows_by_id[doc_id].predicted for doc_id in [*range(40, 60), None]] == [
        int(doc_id % 3 > 0) for doc_id in range(40, 61)
    ]
    assert rows_by_id[100].score == rows_by_id[101].score
    rescored_rows = score_quality(
        documents_df, fit_quality_model(documents_df.repartition(3), labels_df)
    ).collect()
    assert [row.score for row in rescored_rows] == [row.score for row in scored_rows]


def test_handles_empty_labels_and_documents(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(empty_df, make_labels_df(spark, []))
    assert score_quality(empty_df, model).count() == 0
    assert (
        score_quality(make_documents_df(spark, [(1, "text")]), model).first().score
        == 0.5
    )
