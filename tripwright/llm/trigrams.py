"""Character trigram inverted index and regex-to-Boolean-query translation (Cox, 2012).

Posting lists are stored as bitmasks over blocks of 64 consecutive document ids, so intersection and union are bitwise
operations. The index is case-insensitive and supports both case-sensitive and case-insensitive rules.
"""

import re
import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.arrays import pushdown_barrier

# Subpatterns that match more distinct strings than this are not selective enough to be worth enumerating.
_MAX_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Nested character classes, class intersections and comments, which Spark and Python parse differently.
_AMBIGUOUS_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-zA-Z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query over trigrams and subqueries: AND if ``all`` is true, otherwise OR."""

    all: bool
    terms: frozenset["str | TrigramQuery"]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query and its subqueries."""
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or return None if no required trigrams can be derived."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return None
    try:
        with warnings.catch_warnings(action="error"):
            parsed = _parser.parse(pattern)
    except (re.error, Warning):
        return None
    return _to_trigram_query(_analyse_sequence(parsed))


# Analysis result for a subpattern: its exact set of matches, a query that they satisfy, or None if unconstrained.
type _Known = set[str] | TrigramQuery | None


def _all_of(queries: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    terms = frozenset(
        term
        for query in queries
        if query
        for term in (query.terms if query.all else [query])
    )
    return TrigramQuery(True, terms) if terms else None


def _any_of(queries: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    terms = frozenset(queries)
    if None in terms:
        return None
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(False, terms)


def _to_trigram_query(known: _Known) -> TrigramQuery | None:
    if not isinstance(known, set):
        return known
    minimal_strings = [
        text
        for text in known
        if not any(other != text and other in text for other in known)
    ]
    trigram_sets = (
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal_strings
    )
    return _any_of(
        TrigramQuery(True, trigrams) if trigrams else None for trigrams in trigram_sets
    )


def _analyse_sequence(sequence: Iterable[tuple]) -> _Known:
    segments, current = [], {""}
    for match_info in (_analyse_element(*element) for element in sequence):
        if not isinstance(match_info, set):
            segments, current = [*segments, current, match_info], {""}
        elif len(current) * len(match_info) > _MAX_STRINGS:
            segments, current = [*segments, current], match_info
        else:
            current = {prefix + suffix for prefix in current for suffix in match_info}
    return (
        _all_of(map(_to_trigram_query, [*segments, current])) if segments else current
    )


def _analyse_element(opcode: int, argument: object) -> _Known:
    if opcode == syntax.LITERAL:
        return {chr(argument).lower()} if " " <= chr(argument) <= "~" else None
    if opcode == syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode == syntax.IN:
        return _merge_alternatives([_analyse_element(*member) for member in argument])
    if opcode == syntax.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEATS:
        min_count, max_count, body = argument
        if max_count <= 3:
            return _merge_alternatives(
                [
                    _analyse_sequence(list(body) * n)
                    for n in range(min_count, max_count + 1)
                ]
            )
        return _to_trigram_query(_analyse_sequence(list(body) * min(min_count, 3)))
    return None


def _merge_alternatives(branches: list[_Known]) -> _Known:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= _MAX_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_to_trigram_query, branches))


def posting_position(doc_id: Column) -> tuple[Column, Column]:
    """Return a document's block and its bit in that block. Null ids map to 0, which can only add false positives."""
    numeric_id = F.coalesce(doc_id.cast("long"), F.lit(0))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), numeric_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(numeric_id, 6), bit


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the posting lists: one row per ``trigram`` and ``block``, with a bitmask of matching ``documents``.

    The full index can be persisted and reused for any rule. For a single scan, it is much cheaper to index only
    the ``trigrams`` that its rules reference.
    """
    block, bit = posting_position(F.col("doc_id"))
    texts = documents.select(
        block.alias("block"), bit.alias("bit"), pushdown_barrier(folded=F.lower("text"))
    )
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all("folded", F.lit("(?=([ -~]{3}))"), 1)
        )
    else:
        vocabulary = F.array(*map(F.lit, sorted(trigrams))).cast("array<string>")
        doc_trigrams = F.filter(
            vocabulary, lambda trigram: F.contains("folded", trigram)
        )
    postings = texts.select("block", "bit", F.explode(doc_trigrams).alias("trigram"))
    return postings.groupBy("trigram", "block").agg(F.bit_or("bit").alias("documents"))


def candidate_masks(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``block`` that has a candidate document, with one bitmask of candidates per query in ``masks``."""

    def build_mask(term: str | TrigramQuery) -> Column:
        if isinstance(term, str):
            return F.coalesce(F.col("postings")[term], F.lit(0))
        masks = map(build_mask, term.terms)
        return reduce(
            lambda acc, mask: acc.bitwiseAND(mask) if term.all else acc.bitwiseOR(mask),
            masks,
        )

    postings = index.filter(
        F.col("trigram").isin(
            sorted(set().union(*(query.trigrams for query in queries)))
        )
    )
    blocks = postings.groupBy("block").agg(
        F.expr("map_from_entries(collect_list((trigram, documents))) AS postings")
    )
    masks = blocks.select(
        "block", pushdown_barrier(masks=F.array(*map(build_mask, queries)))
    )
    return masks.filter(F.exists("masks", lambda mask: mask != 0))
