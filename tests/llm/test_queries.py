"""Tests for the queries and the pipeline on the sample datasets."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_secret_scan import reference_spans
from tripwright.llm import queries
from tripwright.llm.datasets import load_vocabulary
from tripwright.llm.secret_scan import GENERIC_RULES
from tripwright.llm.tasks import materialise


def read_column_by_id(data_dir, table, column):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def with_copies(datasets, tmp_path_factory):
    """Write the sample's pages and embeddings with synthetic duplicates, near duplicates and nulls added."""
    output_dir = tmp_path_factory.mktemp("copies")
    sample_dir = datasets["small"]
    projections = {
        "pages": "page_id + 9000, nullif(upper(url), url), if(page_id % 7 = 0, NULL, html)",
        "embeddings": """vec_id + 9000,
            if(vec_id % 7 = 0, NULL, [x + vec_id % 5 / 50 FOR x IN embedding]::FLOAT[]), label""",
    }
    for table, projection in projections.items():
        source = f"'{sample_dir}/{table}.parquet'"
        duckdb.sql(
            f"COPY (FROM {source} UNION ALL SELECT {projection} FROM {source}) TO '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "archive_pages",
        "judge_page_urls",
        "link_similar_embeddings",
        "search_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, with_copies, name):
    with duckdb.connect() as connection:
        for path in Path(with_copies).iterdir():
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    actual = getattr(queries, name)(spark, with_copies).toArrow()
    assert actual.schema.types == expected.schema.types
    assert sorted(actual.to_pylist(), key=str) == sorted(expected.to_pylist(), key=str)


@pytest.mark.parametrize(
    ("query", "label", "rare", "folds", "fold"),
    [
        (queries.score_document_quality, "quality", 0, 5, 0),
        (queries.score_document_toxicity, "toxic", 1, 4, 2),
    ],
)
def test_classifier_detects_minority_class_in_held_out_documents(
    spark, datasets, query, label, rare, folds, fold
):
    labels = read_column_by_id(datasets["large"], "labels", label)
    scored_rows = query(spark, datasets["large"]).collect()
    assert (
        len(scored_rows)
        == pq.read_metadata(f"{datasets['large']}/documents.parquet").num_rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id] == rare, row.predicted == rare)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[True, True] >= 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True], 1
    )


def test_detects_most_toxic_documents_with_small_training_set(spark, datasets):
    labels = read_column_by_id(datasets["small"], "labels", "toxic")
    held_out_rows = (
        queries.score_document_toxicity(spark, datasets["small"])
        .where("held_out")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 6 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_secret_and_token_digests_match_reference(spark, datasets):
    texts = read_column_by_id(datasets["small"], "documents", "text")
    encode = make_reference_encoder(load_vocabulary())
    secrets = {
        row.doc_id: row[1:5]
        for row in queries.find_secrets(spark, datasets["small"]).collect()
    }
    tokens = {
        row.doc_id: row[1:]
        for row in queries.tokenise_documents(spark, datasets["small"]).collect()
    }
    for doc_id, text in texts.items():
        spans, ids = reference_spans(text, GENERIC_RULES), np.array(encode(text), "<u4")
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        ).encode()
        kind_counts = Counter(kind for *_, kind in spans)
        assert secrets[doc_id] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            hashlib.sha256(serialised_spans).hexdigest(),
        )
        assert tokens[doc_id] == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )


def test_mix_preserves_total_corpus_size(spark, datasets):
    mix = queries.mix_sources(spark, datasets["large"]).toPandas()
    source_stats = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max", "source_size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        abs(source_stats.taken - source_stats.target) <= source_stats["size"] / 2
    ).all()
    assert (source_stats.target <= 3 * source_stats.source_size).all() and (
        mix.taken <= 3 * mix["size"]
    ).all()


def test_each_pipeline_stage_transforms_previous_stage_output(spark, datasets):
    # The credential below is a dummy value for this test.
    clean_text = random_text(1, 400)
    injected_rows = [
        (9001, clean_text),
        (9002, f"{clean_text} again"),
        (9003, "token=abcdefghijklmnop!"),
        (9004, None),
        (9001, clean_text),
    ]
    sample_df = spark.read.parquet(f"{datasets['small']}/documents.parquet")
    injected_df = spark.createDataFrame(
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in injected_rows],
        sample_df.schema,
    )
    stage_dfs = [with_conflicting_columns(sample_df.union(injected_df))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], datasets["small"])))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    toxicity_labels = read_column_by_id(datasets["small"], "labels", "toxic")
    dropped_by_label = Counter(
        toxicity_labels.get(doc_id)
        for doc_id in {row.doc_id for row in raw} - {row.doc_id for row in non_toxic}
    )
    assert (
        dropped_by_label[1] > sum(toxicity_labels.values()) / 2
        and dropped_by_label[0] <= 2
    )
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in non_toxic})
    )
    texts = {row.doc_id: row.text for row in redacted}
    assert {doc_id: text for doc_id, text in texts.items() if doc_id > 9000} == {
        9001: clean_text,
        9003: "[REDACTED]!",
        9004: None,
    }
    assert len(redacted) == len(deduplicated)
    assert all(
        not reference_spans(row.text) and row.n_chars == len(row.text or "")
        for row in redacted
    )
    word_counts = [
        sum(len(re.findall(r"\S+", row.text or "")) for row in rows)
        for rows in (mixed, redacted)
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.05)
    encode = make_reference_encoder(load_vocabulary())
    assert sorted(row[:2] for row in encoded) == sorted(
        (row.doc_id, encode(texts[row.doc_id] or "")) for row in mixed
    )


def test_pipeline_handles_empty_tables(spark, datasets, tmp_path):
    for table in ("documents", "labels"):
        schema = pq.read_schema(f"{datasets['small']}/{table}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
