"""Compare URL filtering with a brute-force evaluation of every rule."""

import random
import re

import pytest

from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tripwright.llm.url_filter import UrlRule, apply_url_rules, create_rules_df

EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://A.B",
    "x://a.b?/x",
    "x://a.b#/x",
    "x://a.b:80/x",
    "x://É.a/x\n/y",
    "x://.a/",
    "x://a./",
    "a?u=y://a.b/x://b/",
    "x://" + "a." * 20_000 + "b/" + "x/" * 20_000,
    "x://ba/x",
    "x://ba/x",
]


def reference_url_verdict(url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    return (
        url,
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else "allow",
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force(spark, prefix_bytes):
    rng = random.Random(1)

    def random_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ba", "c"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/y/"], k=rng.randint(0, max_segments))
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *random_host_and_path(3))
        for _ in range(150)
    ]
    urls = EDGE_CASE_URLS + [
        "http://{}{}?q=/x".format(*random_host_and_path(4)) for _ in range(1500)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    result_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules), prefix_bytes=prefix_bytes
    )
    actual = map(
        tuple, result_df.select("url", "host", "path", "rule", "verdict").collect()
    )
    assert sorted(actual, key=str) == sorted(
        (reference_url_verdict(url, rules) for url in urls), key=str
    )
    assert sorted(result_df.columns) == sorted(pages_df.columns)


def test_handles_empty_inputs_and_avoids_python_udfs_and_cross_joins(spark):
    pages_df = spark.range(3).selectExpr("'x://a/' || id AS url")
    rules_df = create_rules_df(spark, [UrlRule("block", "A", None)])
    assert [row.verdict for row in apply_url_rules(pages_df, rules_df).collect()] == [
        "block"
    ] * 3
    assert [
        row.rule
        for row in apply_url_rules(pages_df, create_rules_df(spark, [])).collect()
    ] == [None] * 3
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian",
        get_physical_plan(apply_url_rules(pages_df, rules_df)),
    )


@pytest.mark.parametrize(
    "rule",
    [
        ("deny", "a", "/"),
        ("block", None, "/"),
        ("block", "a/b", ""),
        ("block", "a", "b"),
    ],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="malformed"):
        apply_url_rules(
            spark.range(1).selectExpr("'' AS url"),
            create_rules_df(spark, [UrlRule(*rule)]),
        )
