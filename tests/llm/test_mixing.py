"""Tests for per-source target sizes and weighted sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, with_conflicting_columns
from tripwright.llm.mixing import (
    apply_mix,
    measure_documents,
    plan_mix,
    assign_cyclic_weights,
)


def make_source_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def make_mix_plan(documents_df, quality=None, **options):
    measured_df = measure_documents(documents_df, quality)
    return plan_mix(
        measured_df, assign_cyclic_weights(measured_df, (5, 2, 1)), **options
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Weights 5, 2, 1, 5 split 13,000 words. "B" hits its cap immediately, and "a" only after redistribution.
    sources = ["B"] * 10 + ["a"] * 80 + ["é"] * 810 + [None] * 400
    documents_df = make_source_documents_df(
        spark,
        [
            (doc_id, random_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    plan_rows = make_mix_plan(documents_df).collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    targets = {"B": 300, "a": 2400, "é": 10_300 / 6, None: 10_300 * 5 / 6}
    assert {
        source: rows[0].target for source, rows in rows_by_source.items()
    } == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in rows)
        for source, rows in rows_by_source.items()
    } == pytest.approx(targets, abs=5)
    copies = {
        source: {row.copies for row in rows} for source, rows in rows_by_source.items()
    }
    assert copies == {"B": {3}, "a": {3}, "é": {0, 1}, None: {2, 3}}
    assert sorted(make_mix_plan(documents_df.repartition(3)).collect()) == sorted(
        plan_rows
    )


def test_samples_documents_in_proportion_to_quality(spark):
    documents_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    plan_df = make_mix_plan(
        documents_df, quality=F.expr("1 + 3 * (doc_id % 2)"), budget=2000
    )
    sampled_by_quality = dict(plan_df.groupBy("quality").sum("taken").collect())
    assert sampled_by_quality[1] + sampled_by_quality[4] == 2000
    assert sampled_by_quality[4] / sampled_by_quality[1] == pytest.approx(4, rel=0.2)


def test_measures_plans_and_upsamples_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "x\x0by\xa0z\x1c \r", "c"),
        (4, "p q", "d"),
        (4, "p q", "d"),
        (4, "r", "d"),
    ]
    documents_df = with_conflicting_columns(
        make_source_documents_df(spark, [*rows, (None, "w " * 200_000, None)])
    )
    plan_df = make_mix_plan(documents_df)
    actual = [(row.doc_id, row.size, row.copies) for row in plan_df.collect()]
    assert Counter(actual) == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 3),
            (4, 2, 3),
            (4, 2, 3),
            (4, 1, 3),
            (None, 200_000, 1),
        ]
    )
    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    assert Counter(row.text[0] for row in mixed_df.collect()) == {
        "x": 3,
        "p": 6,
        "r": 3,
        "w": 1,
    }


def test_excludes_unweighted_sources_and_handles_empty_input(spark):
    measured_df = measure_documents(
        make_source_documents_df(spark, [(1, "a b", "kept"), (2, "c d", "unlisted")]),
        F.lit(None),
    )
    weights_df = spark.createDataFrame(
        [("kept", 1), ("absent", 9)], "source string, weight int"
    )
    assert dict(
        plan_mix(measured_df, weights_df, budget=99)
        .select("doc_id", "copies")
        .collect()
    ) == {1: 3, 2: 0}
    assert (
        apply_mix(
            make_source_documents_df(spark, []),
            make_mix_plan(make_source_documents_df(spark, [])),
        ).count()
        == 0
    )
