"""URL allowlist and blocklist matching with hash-prefix joins, using only built-in Spark functions.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. These are equi-joined
to the rules on a SHA-256 prefix, matches are verified against the full digest, and the longest rule takes precedence.
The cost per URL does not grow with the number of rules.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.arrays import pushdown_barrier
from tripwright.operators.keyed import skew_safe_join

VERDICTS = ("allow", "block")
# These limits cap each rule at a few kilobytes and bound the number of distinct rule shapes.
MAX_RULE_HOST, MAX_RULE_PATH = 253, 2048
MAX_BROADCAST_BYTES = 8 << 20


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by :func:`apply_url_rules`."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(0, 1, 1, 1).select(
        F.inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Match each row's ``url`` against the rules and add ``host``, ``path``, ``rule`` and ``verdict`` columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If several ``rules``
    (``verdict``, ``host``, ``path``) match, the longest applies, with ties broken by longer host, then block over
    allow. If none match, the rule is null and the verdict is ``default``. A null rule path is treated as empty; other
    malformed rules raise ``ValueError``.

    All input rows are preserved, including duplicates. Existing columns with any of the four names are overwritten.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default must be allow or block, and a hash prefix has 1 to 7 bytes"
        )
    rules = rules.select(
        "verdict",
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    shapes, rule_bytes = _get_rule_stats(rules)
    hashed_rules = rules.select(
        *_hash_url_columns(F.col("host"), F.col("path"), prefix_bytes, "rule_digest"),
        F.expr(
            "struct(length(host || path), length(host), verdict, host || path AS rule) AS standing"
        ),
    )
    if rule_bytes <= MAX_BROADCAST_BYTES:
        hashed_rules = F.broadcast(hashed_rules)

    url, url_pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, url_pattern, 1)),
            "path": F.regexp_extract(url, url_pattern, 2),
        }
    )
    lookups = parsed_pages.select(
        "host", "path", F.inline(_build_lookup_expressions(shapes))
    )
    probes = lookups.select(
        "host",
        "path",
        *_hash_url_columns(F.col("suffix"), F.col("start"), prefix_bytes, "digest"),
    )
    probes = probes.select(
        "host", "path", pushdown_barrier(prefix=F.col("prefix"), digest=F.col("digest"))
    )
    matches = skew_safe_join(
        probes, hashed_rules, ["prefix"], "inner", "digest = rule_digest"
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max("standing").alias("standing")
    )
    join_condition = F.expr("page.host <=> winner.host AND page.path <=> winner.path")
    joined = parsed_pages.alias("page").join(
        best_matches.alias("winner"), join_condition, "left"
    )
    return joined.select(
        "page.*",
        "winner.standing.rule",
        F.coalesce("winner.standing.verdict", F.lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _hash_url_columns(
    host: Column, path: Column, prefix_bytes: int, digest_name: str
) -> tuple[Column, Column]:
    digest = F.sha2(F.concat(host, path), 256)
    prefix = F.conv(F.left(digest, F.lit(2 * prefix_bytes)), 16, 10).cast("long")
    return prefix.alias("prefix"), digest.alias(digest_name)


def _get_rule_stats(rules: DataFrame) -> tuple[Column, int]:
    """Validate the rules and return their distinct shapes and estimated size in bytes.

    A shape is the number of host labels, the path length and whether the path has a trailing slash.
    """
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & F.col("host").rlike(rf"\A[^/?#]{{1,{MAX_RULE_HOST}}}\z")
        & F.col("path").rlike(rf"\A(/[^?#]{{0,{MAX_RULE_PATH - 1}}})?\z")
    )
    shape = "struct(size(split(host, '[.]')) AS labels, length(path) AS length, endswith(path, '/') AS is_folder)"
    shapes_json, size_bytes, malformed_rule = rules.select(
        F.expr(f"to_json(collect_set({shape}))"),
        F.expr("coalesce(sum(octet_length(host || path) + 128), 0)"),
        F.min(F.when(~F.coalesce(is_valid, F.lit(False)), F.to_json(F.struct("*")))),
    ).first()
    if malformed_rule:
        raise ValueError(f"malformed URL rule: {malformed_rule}")
    return (
        F.from_json(
            F.lit(shapes_json), "array<struct<labels:int,length:int,is_folder:boolean>>"
        ),
        size_bytes,
    )


def _build_lookup_expressions(shapes: Column) -> Column:
    """Build the host suffix (``suffix``) and path prefix (``start``) for each rule shape compatible with the URL."""
    host, path = F.col("host"), F.col("path")
    label_count = F.length(host) - F.length(F.replace(host, F.lit("."))) + 1

    def matches_shape(shape: Column) -> Column:
        trailing_slash_matches = (
            F.left(path, shape.length).endswith("/") == shape.is_folder
        )
        return (
            (shape.labels <= label_count)
            & (shape.length <= F.length(path))
            & trailing_slash_matches
        )

    def build_lookup_key(shape: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -shape.labels)
        return F.struct(
            suffix.alias("suffix"), F.left(path, shape.length).alias("start")
        )

    return F.transform(F.filter(shapes, matches_shape), build_lookup_key)
