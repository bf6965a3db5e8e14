"""Tests for maximal-scoring segments and toxic passage detection. The toxic words are made up."""

import random

import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tripwright.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)

TOXIC_WORDS = ["grobnik", "flürp", "snarg"]


def reference_maximal_segments(scores, start, end):
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(first, last) for first in range(start, end) for last in range(first, end)]
    best = max(
        (
            (sum(scores[first : last + 1]), first - last, first, last)
            for first, last in spans
        ),
        default=(0,),
    )
    if best[0] <= 0:
        return []
    score, _, first, last = best
    return [
        *reference_maximal_segments(scores, start, first),
        (first, last, score),
        *reference_maximal_segments(scores, last + 1, end),
    ]


def test_linear_scan_finds_all_maximal_segments():
    rng = random.Random(0)
    for _ in range(1500):
        scores = [rng.randint(-6, 5) for _ in range(rng.randint(0, 18))]
        assert find_maximal_segments(scores) == reference_maximal_segments(
            scores, 0, len(scores)
        )


def make_toxic_text(seed):
    words = random_words(seed, 100)
    words[10:90:30] = random.Random(seed).choices(TOXIC_WORDS, k=3)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, random_text(doc_id, 100) if doc_id % 8 else make_toxic_text(doc_id))
        for doc_id in range(400)
    ]
    near_duplicates = [
        (doc_id, f"harmless oddity {make_toxic_text(0)} {doc_id}")
        for doc_id in range(400, 1200, 8)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows + near_duplicates
    ] + [(1, None), (None, 1), (8, 0), (2000, 0)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *near_duplicates, rows[3], (2000, None)])
    )
    return fit_toxicity_model(documents_df, make_labels_df(spark, labels))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grobnik, you FLÜRP and snarg", "snarg… “grobnik” flürp"]
    text = f"😀 {random_text(1, 60_000)} {passages[0]}! {random_text(2, 60_000)} {passages[1]}"
    result = score_toxicity(make_documents_df(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in result.passages] == passages
    assert result.predicted == 1


def test_detects_unseen_inflections_by_stem(spark, model):
    passage = "Grobniks and grobning grobnikery"
    text = f"{random_text(3, 50)} {passage} {random_text(4, 50)} grob"
    result = score_toxicity(make_documents_df(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in result.passages] == [passage]
    assert result.predicted == 1


def test_learns_rare_stem_from_distinct_inflections_but_not_from_repetition(spark):
    def make_inflections(seed):
        return " ".join(f"blarg{suffix}" for suffix in random_words(seed, 4))

    toxic_rows = [
        (
            doc_id,
            f"{random_text(doc_id, 90)} {make_inflections(doc_id)}"
            + " teapot" * 50 * (doc_id == 0),
        )
        for doc_id in range(4)
    ]
    toxic_rows += [(doc_id, make_toxic_text(doc_id)) for doc_id in range(4, 30)]
    clean_rows = [
        (doc_id, random_text(doc_id, 100) + " blargish" * (doc_id < 38))
        for doc_id in range(30, 240)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(240)]
    )
    model = fit_toxicity_model(
        make_documents_df(spark, toxic_rows + clean_rows), labels_df
    )
    suffixes = [make_inflections(1000), "teapot " * 9, "blargish"]
    test_rows = [
        (doc_id, f"{random_text(1000, 100)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    assert [
        row.predicted
        for row in score_toxicity(make_documents_df(spark, test_rows), model).collect()
    ] == [1, 0, 0]


def test_drops_toxic_rows_and_keeps_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, random_text(7, 100_000)),
        (4, "a harmless oddity"),
        (4, "a harmless oddity"),
    ]
    clean_rows += [(doc_id, random_text(doc_id, 100)) for doc_id in range(5000, 5100)]
    documents_df = with_conflicting_columns(
        make_documents_df(
            spark,
            clean_rows
            + [(doc_id, make_toxic_text(doc_id)) for doc_id in range(6000, 6030)],
        )
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == clean_rows
    assert all(
        0 < row.score <= 1 for row in score_toxicity(documents_df, model).collect()
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_flags_nothing_unless_trained_on_both_classes(spark, label):
    documents_df = make_documents_df(
        spark, [(doc_id, make_toxic_text(doc_id)) for doc_id in range(30)]
    )
    model = fit_toxicity_model(
        documents_df, make_labels_df(spark, [(doc_id, label) for doc_id in range(30)])
    )
    assert drop_toxic(documents_df, model).count() == 30
    assert score_toxicity(documents_df.limit(0), model).count() == 0
