"""Compare secret scans with a brute-force scan of every rule on every text. All credentials here are fake."""

import random
import re

import pytest

from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tripwright.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from tripwright.llm.trigrams import (
    candidate_masks,
    build_trigram_index,
    build_trigram_query,
)

FRAGMENTS = [
    "password",
    "PassWD",
    "secret",
    "TOKEN",
    "api_key",
    "apikey",
    "=",
    "=",
    " = ",
    ": ",
    "'",
    '"',
    " ",
    "\n",
    "😀é",
    "İ",
    "AKIA",
    "ABCDEFG0123456",
    "0123456789abcdef",
    "deadbeef",
    "x" * 11,
    "ghp_",
    "Z" * 36,
    "xoxb-",
    "eyJabcdefgh.",
    "-----BEGIN RSA PRIVATE KEY-----",
    "-----END RSA PRIVATE KEY-----",
]


def reference_spans(text, rules=DEFAULT_RULES):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_trigram_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return query is None or (all if query.all else any)(
        matches_trigram_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize("stored_index", [False, True])
def test_spans_match_full_scan(spark, stored_index):
    rng = random.Random(0)
    rows = [
        (doc_id - 300, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))))
        for doc_id in range(600)
    ]
    rows += [
        (None, "token=" + "q" * 12),
        (1, None),
        rows[5],
        (7, "token: secret: " + "q" * 20),
        (2**62, "é AKIA" + "7" * 14),
    ]
    rows += [(900, "é" * 1_000_000 + " 0123456789abcdef" * 20_000)]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    scanned_df = scan_secrets(
        documents_df, index=build_trigram_index(documents_df) if stored_index else None
    )
    actual = scanned_df.select("text", "spans").collect()
    assert len(actual) == len(rows) and sorted(scanned_df.columns) == sorted(
        documents_df.columns
    )
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    for row in actual:
        assert [span[:4] for span in row.spans] == reference_spans(row.text)


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)

    def random_pattern(depth):
        if not depth:
            return rng.choice(
                [
                    "a",
                    "b",
                    "ab",
                    "abc",
                    "Ba",
                    "[ab]",
                    "[^a]",
                    ".",
                    r"\b",
                    "(?=a)",
                    "(?!abc)",
                ]
            )
        template = rng.choice(
            [
                "{}{}",
                "{}{}",
                "({}|{})",
                "({})?{}",
                "({})+{}",
                "({})*{}",
                "({}){{2,3}}{}",
                "(?i:{}){}",
            ]
        )
        return template.format(random_pattern(depth - 1), random_pattern(depth - 1))

    texts = [
        "".join(rng.choices(["a", "b", "c", "B", "ab", "abc"], k=9)) for _ in range(150)
    ]
    pruned_count = 0
    for pattern in (random_pattern(rng.randint(1, 3)) for _ in range(400)):
        query = build_trigram_query(pattern)
        pruned_texts = [
            text for text in texts if not matches_trigram_query(query, text)
        ]
        assert not any(re.search(pattern, text) for text in pruned_texts), pattern
        pruned_count += len(pruned_texts)
    assert pruned_count > 5000


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[bc]]xyz", "(?x)a b c"],
)
def test_trigram_query_is_none_without_guaranteed_trigrams(pattern):
    assert build_trigram_query(pattern) is None


def test_candidates_include_only_documents_with_all_trigrams(spark):
    index = build_trigram_index(
        make_documents_df(
            spark, [(0, "aki"), (1, "kia aki"), (2, "AKIA"), (70, "none")]
        )
    )
    assert candidate_masks(index, [build_trigram_query("AKIA[A-Z]+")]).collect() == [
        (0, [0b110])
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f'é token="{"ab" * 10}zz" 😀 {"0" * 16}': 'é [REDACTED]" 😀 [REDACTED]',
        f"AKIA{'1' * 16}abc.": "[REDACTED].",
        "password=short": "password=short",
        "": "",
        None: None,
    }
    documents_df = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(expected_by_text)))
    )
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected_by_text.values()
    )
    assert redact_secrets(documents_df.limit(0)).count() == 0


def test_scan_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    documents_df = spark.range(9).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    for rules in (DEFAULT_RULES, [SecretRule("digits", "[0-9]{4}")]):
        assert not re.search(
            "Python|Arrow|Pandas|NestedLoop",
            get_physical_plan(scan_secrets(documents_df, rules)),
        )
