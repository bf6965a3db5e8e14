"""Detect and redact credentials in text using only built-in Spark functions.

A trigram index prefilters the documents, so each rule's regex runs only on its candidates. A rule with no required
trigrams runs on every document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.tasks import materialise, sanitise_text
from tripwright.llm.trigrams import (
    candidate_masks,
    posting_position,
    build_trigram_index,
    build_trigram_query,
)

_SPANS_SCHEMA = "array<struct<start:long,rule:int,end:long,kind:string,byte_start:long,byte_end:long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one ``kind`` of secret.

    Reports the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least ``min_length``
    characters. The pattern uses Spark's regex syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credential formats with a documented prefix or delimiters.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``spans`` column locating the secrets in each ``text``, sorted by start offset and then by rule order.

    Each span covers a full match and holds its ``kind``, its ``rule`` index, ``start`` and ``end`` in code points,
    and ``byte_start`` and ``byte_end`` in UTF-8 bytes. Offsets are zero-based and end-exclusive. Spans from different
    rules may overlap. ``index`` is a materialised :func:`build_trigram_index` result for these documents; if omitted,
    an index is built for just the trigrams the rules need.

    Returns one row per input row, including rows with null or duplicate ids. Null text has no spans. An existing
    ``spans`` column is replaced.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    scanned = documents.drop("spans").alias("document")
    block, bit = posting_position(F.col("document.doc_id"))
    spans = [
        _find_rule_spans(sanitise_text("document.text"), rule, rule_id)
        for rule_id, rule in enumerate(rules)
    ]
    if queries:
        if index is None:
            index = build_trigram_index(
                documents, set().union(*(query.trigrams for query in queries.values()))
            )
        candidates = materialise(candidate_masks(index, list(queries.values()))).alias(
            "candidates"
        )
        scanned = scanned.join(candidates, block == F.col("candidates.block"), "left")
        for mask_idx, rule_id in enumerate(queries):
            spans[rule_id] = F.when(
                F.col("candidates.masks")[mask_idx].bitwiseAND(bit) != 0, spans[rule_id]
            )
    all_spans = F.concat(
        *(F.coalesce(rule_spans, F.array().cast(_SPANS_SCHEMA)) for rule_spans in spans)
    )
    return scanned.select("document.*", F.sort_array(all_spans).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans into one replacement.

    All rows and columns are preserved. Null text and text without secrets are returned unchanged.
    """
    scanned = scan_secrets(
        documents.select("doc_id", "text", F.struct("*").alias("row")), rules
    )

    def replace_spans(spans: Column, running_max_ends: Column, text: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return text.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
                "string"
            )

        def replace_span(span: Column, i: Column) -> Column:
            gap_start = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            replacement = F.concat(
                slice_bytes(gap_start, span.byte_start), F.lit(placeholder)
            )
            return F.when(span.byte_start >= gap_start, replacement)

        return F.concat(
            F.array_join(F.transform(spans, replace_span), ""),
            slice_bytes(F.array_max(running_max_ends), F.length(text)),
        )

    def redact_text(spans: Column) -> Column:
        args = (
            spans,
            _prefix_scan(spans.byte_end, F.greatest),
            sanitise_text().cast("binary"),
        )
        return F.when(F.size(spans) > 0, _bind_once(replace_spans, *args)).otherwise(
            F.col("text")
        )

    redacted_row = F.col("row").withField(
        "text", _bind_once(redact_text, F.col("spans"))
    )
    return scanned.select(redacted_row.alias("row")).select("row.*")


def _find_rule_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return the spans matched by one rule, or null if its pattern does not match.

    Spark does not return match offsets, so they are computed as cumulative lengths of the matches and their gaps.
    """
    pattern = F.lit(rule.pattern)

    def build_spans(
        matches: Column, captures: Column, ends: Column, byte_ends: Column
    ) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            end, byte_end = ends[i], byte_ends[i]
            start = end - F.length(match)
            byte_start = byte_end - F.octet_length(match)
            return F.struct(
                start, F.lit(rule_id), end, F.lit(rule.kind), byte_start, byte_end
            )

        return F.filter(
            F.transform(matches, build_span),
            lambda _, i: F.length(captures[i]) >= rule.min_length,
        )

    def locate_matches(matches: Column, chunks: Column) -> Column:
        ends = (
            _prefix_scan(
                F.transform(chunks, lambda chunk: length_func(chunk).cast("long")),
                lambda a, b: a + b,
            )
            for length_func in (F.length, F.octet_length)
        )
        return _bind_once(
            build_spans, matches, F.regexp_extract_all(text, pattern, rule.group), *ends
        )

    def locate_if_matched(matches: Column) -> Column:
        chunks = F.zip_with(
            F.split(text, pattern), matches, lambda gap, match: F.concat(gap, match)
        )
        return F.when(
            F.size(matches) > 0,
            _bind_once(locate_matches, matches, chunks).cast(_SPANS_SCHEMA),
        )

    return _bind_once(locate_if_matched, F.regexp_extract_all(text, pattern, 0))


def _bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Apply ``func(*values)``, evaluating each value once even if higher-order functions reference it repeatedly."""
    bindings = F.struct(*(value.alias(f"value{i}") for i, value in enumerate(values)))
    return F.transform(
        F.array(bindings),
        lambda row: func(*(row[f"value{i}"] for i in range(len(values)))),
    )[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array. Stride doubling makes it O(n log n), not O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return _bind_once(scan, values)
