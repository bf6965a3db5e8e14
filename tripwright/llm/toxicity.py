"""Detect toxic passages as maximal-scoring segments of a text.

Each word is scored by its log-odds, under a Dirichlet prior, of appearing in a toxic rather than a clean document
(Monroe, Colaresi and Quinn, 2008). A linear scan finds all maximal segments (Ruzzo and Tompa, 1999). Segment scores
in clean text have an exponential tail, so the highest score in a text follows an extreme-value distribution (Karlin
and Altschul, 1990). This gives an E-value: the expected number of segments scoring at least as high in a clean text
of the same length. Evidence is summed over the significant segments, so a short passage in a long text is neither
diluted nor overweighted.

Stems are scored like words, and each word takes the highest score among itself and its stems. This catches inflected
or compound insults that are rare in or absent from the labelled documents. A stem's term frequency is the number of
distinct words in the document that share it, so a few toxic documents can make a stem significant, while repeating a
word has no effect.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged, words
from tripwright.llm.samples import sample_labelled_documents
from tripwright.llm.tasks import (
    map_batches,
    materialise,
    materialise_with_metrics,
    apply_text_udf,
    slice_texts,
    sanitise_text,
)

# Minimum log-odds, and minimum log-likelihood ratio against chance, for a word to be scored individually.
MIN_LOG_ODDS, MIN_SIGNIFICANCE = 2.0, 5.0
# Lengths, in characters, of the prefixes used as stems of longer words.
STEM_LENGTHS = (5, 7)
# Cap on a stem's term frequency per labelled document, so the topic of a long text is not mistaken for abuse.
SATURATED_USES = 6

_SEGMENTS_SCHEMA = (
    "struct<words:long,segments:array<struct<start:long,end:long,score:double>>>"
)
_COUNT_BLOCK_BYTES = 4 << 20
_MINHASH_BANDS = 4
_SUFFIX_MASK = (1 << 18) - 1
# Prior (intercept, slope) of the logistic link: the log-odds of a 1-in-20 base rate, plus the document's evidence.
_PRIOR_LINK = (-3.0, 1.0)
# A text with no significant passage scores at most 0.2, regardless of class balance.
_MAX_INTERCEPT = -1.4
_MAX_FITTED_EVIDENCE = 20


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of significant ``words`` and stems, plus one pooled negative score for all ``other`` words.

    The middle row of ``scores`` is fitted on all documents. Each later row holds out one more toxic occurrence, and
    each earlier row one more clean occurrence. Words with a score of 0 fall back to ``other``.
    """

    words: np.ndarray
    scores: np.ndarray
    other: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the per-word ``rate`` and score ``decay`` of segments in clean text, and a logistic calibration."""

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float = _PRIOR_LINK[0]
    slope: float = _PRIOR_LINK[1]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 500_000,
    max_words: int = 200_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents using ``labels`` (``doc_id``, ``label``), where 1 is toxic.

    Term counting is distributed. ``prior`` is a per-word pseudocount, split between the classes in proportion to their
    total counts. The lexicon keeps the ``max_words`` most significant words. Calibration uses leave-one-out scores.
    Null labels are ignored, and conflicting labels resolve to 1. If either class is missing, the model finds no toxic
    passages.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    examples = _deduplicate_examples(
        materialise(sample_labelled_documents(texts, labels, max_rows))
    )
    lexicon = _fit_lexicon(examples, max_words, prior)
    scanned = examples.select(
        "label",
        _find_segments(examples, lexicon, 2 * F.col("label") - 1).alias("found"),
    )
    excess_sql = f"aggregate(found.segments, 0D, (total, segment) -> total + segment.score - {MIN_LOG_ODDS})"
    # Sum the excess as integer thousandths so the result does not depend on task completion order.
    scanned, clean_metrics = materialise_with_metrics(
        scanned.selectExpr("*", f"{excess_sql} AS excess"),
        words="sum((1 - label) * found.words)",
        segments="sum((1 - label) * size(found.segments))",
        excess="sum((1 - label) * bigint(excess * 1000)) / 1000",
    )
    num_segments = clean_metrics["segments"] + 1
    model = ToxicityModel(
        lexicon,
        num_segments / (clean_metrics["words"] + 1),
        num_segments / (clean_metrics["excess"] + 1),
    )
    evidence = F.least(
        F.round(_sum_evidence(_filter_significant_segments(F.col("found"), model)), 1),
        F.lit(_MAX_FITTED_EVIDENCE),
    )
    intercept, slope = _fit_link(
        sorted(scanned.groupBy(evidence, "label").count().collect())
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score each full text, adding its significant ``passages``, a ``score`` between 0 and 1, and ``predicted``.

    ``predicted`` is 1 when ``score >= threshold``. Each passage has ``start`` and ``end`` offsets in code points
    (zero-based, end-exclusive), a ``score``, and its ``evidence``: the negative log of its E-value.
    Null and empty texts get no passages and the minimum score. Returns one row per input row, replacing any existing
    columns with these three names.
    """
    scanned = documents.withColumn(
        "passages", _find_segments(documents, model.lexicon, F.lit(0))
    )
    scanned = scanned.withColumn(
        "passages", _filter_significant_segments(F.col("passages"), model)
    )
    log_odds = model.intercept + model.slope * _sum_evidence(F.col("passages"))
    scored = scanned.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, leaving all columns unchanged."""
    scored = score_toxicity(
        documents.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def find_maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first index, last index, score), in linear time (Ruzzo-Tompa)."""
    # Each entry: prefix sums before and after a segment, its endpoints, and the nearest earlier entry starting lower.
    stack: list[tuple[float, float, int, int, int]] = []
    total = 0.0
    for last, score in enumerate(scores):
        sum_before, total = total, total + score
        if score <= 0:
            continue
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][0] >= sum_before:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][1] >= total:
                break
            merge_idx = lower_idx
            sum_before, _, first, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((sum_before, total, first, last, lower_idx))
    return [
        (first, last, sum_after - sum_before)
        for sum_before, sum_after, first, last, _ in stack
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicates within each label using MinHash LSH. Near-duplicates almost always share a band.

    Otherwise every rare word in a heavily duplicated toxic document would look toxic.
    """

    def compute_bands(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slice_texts(batch["text"]):
            block = words.TextBlock(batch["text"][rows])
            tokens = block.runs(words.DIGIT)
            shingles, offsets = words.hash_shingles(
                block.hashes(tokens), tokens.bounds, 3
            )
            salted = (
                words.mix64(shingles + salt) for salt in range(2 * _MINHASH_BANDS)
            )
            minhashes = [
                ragged.reduce_lists(np.minimum, hashes, offsets) for hashes in salted
            ]
            bands = (
                np.column_stack(minhashes[::2]) + np.column_stack(minhashes[1::2])
            ).view(np.int64)
            yield {
                "doc_id": batch["doc_id"][rows],
                "label": batch["label"][rows],
                "bands": ragged.from_matrix(bands),
            }

    banded = map_batches(
        examples, compute_bands, "doc_id long, label int, bands array<long>"
    )
    buckets = banded.select("doc_id", "label", F.posexplode("bands")).groupBy(
        "label", "pos", "col"
    )
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = materialise(
        min_id_counts.filter(F.col("count") == _MINHASH_BANDS).select("doc_id")
    )
    # Safe to broadcast: the number of ids is bounded by the limit on labelled documents.
    return examples.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _hash_word_forms(block: words.TextBlock, tokens: words.Spans) -> np.ndarray:
    """Return one row per word with its hash and its stem hashes. Words too short for a stem reuse the word hash."""
    word_hashes = block.hashes(tokens)
    lengths = tokens.ends - tokens.starts
    # Invert the bits to distinguish a stem from a whole word with the same spelling.
    stem_hashes = [
        np.where(lengths > length, ~block.hashes(tokens, length), word_hashes)
        for length in STEM_LENGTHS
    ]
    return np.column_stack([word_hashes, *stem_hashes]).view(np.int64)


def _count_term_frequencies(
    forms: np.ndarray, doc_indices: np.ndarray, flat_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the capped term frequencies at ``flat_indices``, and where each (document, form) first occurs in them."""
    rows = flat_indices // forms.shape[1]
    _, first_indices, group_ids = np.unique(
        forms.take(flat_indices) + doc_indices[rows],
        return_index=True,
        return_inverse=True,
    )
    _, distinct_word_indices = np.unique(forms[rows, 0] + group_ids, return_index=True)
    return (
        np.bincount(group_ids[distinct_word_indices]).clip(max=SATURATED_USES)[
            group_ids
        ],
        first_indices,
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield partial toxic and clean counts per word and stem for each block of a batch."""

    def count_terms(
        texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block = words.TextBlock(texts)
        tokens = block.runs(words.DIGIT)
        forms = _hash_word_forms(block, tokens)
        doc_indices = ragged.parent_indices(tokens.bounds)
        term_freqs, first_indices = _count_term_frequencies(
            forms, doc_indices, np.arange(forms.size)
        )
        return (
            forms.take(first_indices),
            term_freqs[first_indices],
            labels[doc_indices[first_indices // forms.shape[1]]],
        )

    for rows in slice_texts(batch["text"], _COUNT_BLOCK_BYTES):
        texts, labels = batch["text"][rows], batch["label"][rows].to_numpy()
        parts = (count_terms(texts[part], labels[part]) for part in slice_texts(texts))
        forms, term_freqs, is_toxic = map(np.concatenate, zip(*parts))
        vocabulary, inverse = np.unique(forms, return_inverse=True)
        toxic, total = (
            np.bincount(inverse, weights).astype(np.int64)
            for weights in (term_freqs * is_toxic, term_freqs)
        )
        yield {"word": vocabulary, "toxic": toxic, "clean": total - toxic}


def _fit_lexicon(examples: DataFrame, max_words: int, prior: float) -> Lexicon:
    counts = map_batches(examples, _count_words, "word long, toxic long, clean long")
    counts = counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts, totals = materialise_with_metrics(
        counts, toxic="sum(toxic)", clean="sum(clean)"
    )
    toxic_share = (totals["toxic"] + 1) / (totals["toxic"] + totals["clean"] + 2)

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        total = F.greatest(toxic + clean, F.lit(1))
        classes = ((toxic, toxic_share), (clean, 1 - toxic_share))
        return sum(
            count * F.log(F.greatest(count, F.lit(1)) / (total * share))
            for count, share in classes
        )

    def score_term(held_out: Column) -> Column:
        toxic, clean = (
            F.greatest(F.col(label) - F.greatest(count, F.lit(0)), F.lit(0))
            for label, count in (("toxic", held_out), ("clean", -held_out))
        )
        log_odds = F.log(toxic / toxic_share + prior) - F.log(
            clean / (1 - toxic_share) + prior
        )
        is_significant = (log_odds >= MIN_LOG_ODDS) & (
            log_likelihood_ratio(toxic, clean) >= MIN_SIGNIFICANCE
        )
        return F.when(is_significant, log_odds).otherwise(0.0)

    candidates = counts.filter(score_term(F.lit(-SATURATED_USES)) > 0)
    top_terms = candidates.orderBy(
        log_likelihood_ratio(F.col("toxic"), F.col("clean")).desc(), "word"
    ).limit(max_words)
    scores = F.transform(
        F.sequence(F.lit(-SATURATED_USES), F.lit(SATURATED_USES)), score_term
    )
    top_terms = top_terms.withColumn("scores", scores).toArrow().sort_by("word")
    score_matrix = ragged.to_matrix(top_terms["scores"], 2 * SATURATED_USES + 1).T
    toxic_other_prob, clean_other_prob = (
        1
        - top_terms[label].to_numpy()[score_matrix[SATURATED_USES] > 0].sum()
        / (totals[label] + 1)
        for label in ("toxic", "clean")
    )
    return Lexicon(
        top_terms["word"].to_numpy(),
        score_matrix,
        min(np.log(toxic_other_prob / clean_other_prob), -1e-3),
    )


def _find_segments(
    documents: DataFrame, lexicon: Lexicon, label_sign: Column
) -> Column:
    """Return a struct column with each text's word count (``words``) and maximal ``segments``.

    A text's own terms are held out of the toxic counts when ``label_sign`` is 1, and the clean counts when it is -1.
    """
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def scan_block(texts: pa.Array, label_signs: pa.Array) -> pa.Array:
        return _scan(texts, label_signs.to_numpy(), broadcast_lexicon.value)

    return apply_text_udf(
        documents.sparkSession, scan_block, _SEGMENTS_SCHEMA, label_sign
    )


def _score_words(
    forms: np.ndarray,
    doc_indices: np.ndarray,
    label_signs: np.ndarray,
    lexicon: Lexicon,
) -> np.ndarray:
    """Return the highest score among each word's forms, or 0 if none of them is significant."""
    hashes = forms.ravel()
    max_scores = np.zeros(len(forms))
    # Prefilter on the low hash bits, which rejects nearly all forms and is much cheaper than a binary search.
    suffix_filter = np.zeros(_SUFFIX_MASK + 1, bool)
    suffix_filter[lexicon.words & _SUFFIX_MASK] = True
    candidate_indices = np.flatnonzero(suffix_filter[hashes & _SUFFIX_MASK])
    lexicon_indices = np.searchsorted(lexicon.words, hashes[candidate_indices]).clip(
        max=len(lexicon.words) - 1
    )
    in_lexicon = lexicon.words[lexicon_indices] == hashes[candidate_indices]
    hits = candidate_indices[in_lexicon] // forms.shape[1]
    held_out = (
        label_signs[doc_indices[hits]]
        * _count_term_frequencies(forms, doc_indices, candidate_indices[in_lexicon])[0]
    )
    np.maximum.at(
        max_scores,
        hits,
        lexicon.scores[SATURATED_USES + held_out, lexicon_indices[in_lexicon]],
    )
    return max_scores


def _scan(texts: pa.Array, label_signs: np.ndarray, lexicon: Lexicon) -> pa.Array:
    block = words.TextBlock(texts)
    tokens = block.runs(words.DIGIT)
    doc_indices = ragged.parent_indices(tokens.bounds)
    scores = _score_words(
        _hash_word_forms(block, tokens), doc_indices, label_signs, lexicon
    )
    hits = np.flatnonzero(scores)
    doc_indices = doc_indices[hits]
    scores = scores[hits]
    # Collapse each run of other words into one negative score, so the scan takes two steps per significant word.
    collapsed_scores = np.column_stack(
        [(np.diff(hits, prepend=-1) - 1) * lexicon.other, scores]
    )
    segments = [[] for _ in range(len(texts))]
    run_offsets = ragged.run_bounds(doc_indices).tolist()
    for start, end in zip(run_offsets, run_offsets[1:]):
        doc_hits, doc_offset = hits[start:end], block.bounds[doc_indices[start]]
        segments[doc_indices[start]] = [
            (
                tokens.starts[doc_hits[first // 2]] - doc_offset,
                tokens.ends[doc_hits[last // 2]] - doc_offset,
                score,
            )
            for first, last, score in find_maximal_segments(
                collapsed_scores[start:end].ravel().tolist()
            )
        ]
    segment_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
    )
    columns = [np.diff(tokens.bounds), pa.array(segments, pa.list_(segment_type))]
    return pa.StructArray.from_arrays(columns, ["words", "segments"])


def _filter_significant_segments(scan_result: Column, model: ToxicityModel) -> Column:
    """Keep the segments with an E-value below 1, i.e. expected less than once in a clean text of the same length."""

    def add_evidence(segment: Column) -> Column:
        evidence = model.decay * (segment.score - MIN_LOG_ODDS) - F.log(
            model.rate * scan_result.words
        )
        return segment.withField("evidence", evidence)

    return F.filter(
        F.transform(scan_result.segments, add_evidence),
        lambda segment: segment.evidence > 0,
    )


def _sum_evidence(passages: Column) -> Column:
    return F.aggregate(
        passages, F.lit(0.0), lambda total, passage: total + passage.evidence
    )


def _fit_link(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit a logistic regression of label on evidence by damped Newton steps, weakly regularised towards the prior."""
    evidence, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    coef = np.array(_PRIOR_LINK)
    reg_param = 0.1
    for _ in range(200):
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (labels - probs)) - reg_param * (coef - _PRIOR_LINK),
        )
        coef += step / max(1, np.abs(features @ step).max(initial=0))
    return min(float(coef[0]), _MAX_INTERCEPT), max(float(coef[1]), 0.1)
