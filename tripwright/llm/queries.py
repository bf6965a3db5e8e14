"""Queries that run each corpus operator on a full table in a dataset directory, with DuckDB reference SQL for tests."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import (
    bpe,
    mixing,
    quality,
    secret_scan,
    top_k,
    toxicity,
    url_filter,
    warc,
)
from tripwright.llm.datasets import (
    QUALITY_LABELS,
    TOXICITY_LABELS,
    load,
    load_documents,
    load_vocabulary,
)
from tripwright.llm.embedding_dedup import find_near_duplicate_vectors
from tripwright.llm.weighted_minhash import cluster_near_duplicates
from tripwright.sources.scratch import create_scratch_dir

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and summarise each payload after reading it back by offset."""
    scratch_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(
        load(spark, sf_dir, "pages"),
        f"{scratch_dir}/written",
        crawled_at=datetime.now(UTC),
    )
    report = warc.normalise_archives(
        spark, f"{scratch_dir}/written", f"{scratch_dir}/normalised"
    )
    if error_row := report.filter("error IS NOT NULL").first():
        raise OSError(f"{error_row.source} is damaged: {error_row.error}")
    return warc.describe_pages(
        warc.read_records(warc.read_index(spark, f"{scratch_dir}/normalised"))
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path and allow/block verdict under ``URL_RULES``. Unmatched pages are allowed."""
    pages = load(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    ).drop("url")


JUDGE_PAGE_URLS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
places AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def link_similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(load(spark, sf_dir, "embeddings"))


_FINITE_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS components FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

LINK_SIMILAR_EMBEDDINGS_SQL = f"""
WITH RECURSIVE finite AS MATERIALIZED ({_FINITE_VECTORS}),
usable AS MATERIALIZED (FROM finite WHERE list_dot_product(components, components) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.components, b.components) >= 0.9),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted similarity threshold of 0.8."""
    return cluster_near_duplicates(load_documents(spark, sf_dir))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, cycling through ``SOURCE_WEIGHTS``."""
    doc_stats = mixing.measure_documents(load_documents(spark, sf_dir))
    plan = mixing.plan_mix(
        doc_stats, mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match count per generic rule, a digest of those spans, and the spans for all rules."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return secret_scan.scan_secrets(
        load_documents(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document using its text and log-scale size bucket."""
    size_class = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1) / 2)
    documents = load_documents(spark, sf_dir).select(
        "doc_id", "text", size_class.alias("size_class")
    )
    model = quality.fit_quality_model(
        documents, QUALITY_LABELS.training_labels(spark, sf_dir), ["size_class"]
    )
    scored = quality.score_quality(documents, model)
    return scored.select(
        "doc_id", QUALITY_LABELS.held_out.alias("held_out"), "score", "predicted"
    )


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five other vectors by quantised inner product."""
    vectors = top_k.quantise(load(spark, sf_dir, "embeddings"))
    return top_k.search_index(
        top_k.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


SEARCH_EMBEDDINGS_SQL = f"""
WITH finite AS MATERIALIZED ({_FINITE_VECTORS}),
quantised AS (SELECT vec_id, list_transform(components, lambda x: floor(256 * x)) AS vector FROM finite),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q, quantised c WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def score_document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels, then score every document and count its toxic passages."""
    documents = load_documents(spark, sf_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        documents, TOXICITY_LABELS.training_labels(spark, sf_dir)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        TOXICITY_LABELS.held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )


def tokenise_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_vocabulary()
    encoded = bpe.encode_documents(load_documents(spark, sf_dir), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
