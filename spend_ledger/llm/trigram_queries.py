"""Convert a regular expression into a query for the trigrams that any matching text must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries are conservative:
unsupported syntax adds no constraint, so there are no false negatives. A trigram is three UTF-8
bytes packed into an integer, with A to Z lowercased so that one index serves patterns in either case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

# Maximum number of exact strings to enumerate for a subpattern.
_MAX_STRINGS = 16


class TrigramQuery(NamedTuple):
    """A boolean query that requires ``all`` or ``any`` of its terms, each a trigram or a nested query."""

    needs: str
    terms: frozenset[int | TrigramQuery]

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, TrigramQuery) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery("all", frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery("all", frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery("any", terms)


def _as_query(result: set[bytes] | TrigramQuery) -> TrigramQuery:
    """Convert a set of strings to a query requiring all trigrams of at least one. Queries pass through."""
    if isinstance(result, TrigramQuery):
        return result
    trigram_sets = (
        frozenset(int.from_bytes(text[i : i + 3], "big") for i in range(len(text) - 2))
        for text in result
    )
    return _any_of(TrigramQuery("all", trigrams) for trigrams in trigram_sets)


def _expand_character_class(members: list) -> set[bytes] | TrigramQuery:
    code_points = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < 4:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }


def _analyze_element(opcode, value) -> set[bytes] | TrigramQuery:
    """Return the exact strings an element matches if there are few, otherwise a query that all matches satisfy."""
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, value)])
    if opcode is syntax.IN:
        return _expand_character_class(value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_sequence(value[3])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        min_count, max_count, body = value
        if (min_count, max_count) == (0, 1) and isinstance(
            body_result := _analyze_sequence(body), set
        ):
            return body_result | {b""}
        required = _analyze_sequence(list(body) * min(min_count, 3))
        return required if min_count == max_count <= 3 else _as_query(required)
    return MATCH_ALL


def _analyze_sequence(elements: Iterable) -> set[bytes] | TrigramQuery:
    required, strings = [], {b""}
    for element in elements:
        result = _analyze_element(*element)
        if isinstance(result, TrigramQuery):
            required += [_as_query(strings), result]
            strings = {b""}
        elif len(strings) * len(result) > _MAX_STRINGS:
            required.append(_as_query(strings))
            strings = result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in result}
    return _all_of([*required, _as_query(strings)]) if required else strings


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a pattern matched with ``re.ASCII``. Return ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))
