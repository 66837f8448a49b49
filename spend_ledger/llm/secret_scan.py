"""Secret scanning with a trigram index.

Each rule's regex is compiled to a Boolean trigram query. The inverted index gives the candidate
documents for that query, and the regex runs only on those, so extra rules add very little cost.
A rule with no required trigrams is matched against every text.
"""

import operator
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    size,
    when,
)

from spend_ledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
)
from spend_ledger.llm.tasks import take_doc_keys, map_texts
from spend_ledger.llm.trigram_queries import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_query,
)
from spend_ledger.llm.words import count_pairs
from spend_ledger.session import Scratch


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that finds leftmost, non-overlapping matches of ``pattern``.

    Matches whose ``group`` is shorter than ``min_length`` are dropped. Character classes and case
    folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Password and token assignments, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def build_trigram_index(
    docs: DataFrame, trigram_filter: Collection[int] | None = None
) -> DataFrame:
    """Build an inverted index with one row of ``trigram`` and document key per distinct trigram in a text.

    A full index can be persisted and reused with any rules. For a one-off scan, pass
    ``trigram_filter`` to index only the trigrams that its rules need.
    """

    def build_postings(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        include_mask = np.full(1 << 24, trigram_filter is None)
        include_mask[list(trigram_filter or ())] = True
        starts = np.flatnonzero(include_mask[trigrams])
        ends = np.cumsum([len(text) for text in texts])
        row_indices = np.searchsorted(ends, starts, side="right")
        in_bounds = starts + 3 <= ends[row_indices]
        posting_trigrams, posting_rows, _ = count_pairs(
            trigrams[starts[in_bounds]], row_indices[in_bounds]
        )
        return {
            "trigram": posting_trigrams.astype(np.int32),
            **take_doc_keys(batch, posting_rows),
        }

    return map_texts(
        select_keyed_texts(docs), build_postings, f"trigram int, {DOC_KEY_SCHEMA}"
    )


def _query_to_predicate(term: TrigramQuery | int, trigrams: Column) -> Column:
    if not isinstance(term, TrigramQuery):
        return array_contains(trigrams, term)
    return reduce(
        operator.and_ if term.needs == "all" else operator.or_,
        (_query_to_predicate(t, trigrams) for t in term.terms),
    )


def _collect_rule_trigrams(rules: Sequence[SecretRule]) -> list[int]:
    return sorted(
        set().union(*(build_trigram_query(rule.pattern).trigrams() for rule in rules))
    )


def find_candidate_docs(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the documents that match any rule's trigram query, with the indices of those ``rules``.

    Rules with no required trigrams are skipped. Postings are grouped by document, so a very common
    trigram does not become a hot key.
    """
    postings = index.filter(col("trigram").isin(_collect_rule_trigrams(rules)))
    doc_trigrams = postings.groupBy(*DOC_KEY).agg(
        collect_set("trigram").alias("trigrams")
    )
    queries = enumerate(build_trigram_query(rule.pattern) for rule in rules)
    rule_id_cols = [
        when(_query_to_predicate(query, col("trigrams")), rule_id)
        for rule_id, query in queries
        if query != MATCH_ALL
    ]
    matched_rule_ids = array_compact(array(*rule_id_cols).cast("array<smallint>"))
    return doc_trigrams.select(*DOC_KEY, matched_rule_ids.alias("rules")).filter(
        size("rules") > 0
    )


def find_secrets(
    docs: DataFrame,
    scratch: Scratch,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and rows with a null id.

    Each span has the ``kind``, ``start`` and exclusive ``end`` of a full match, as zero-based code
    point offsets. Spans are sorted by start and then by rule, and spans from different rules may
    overlap. Null or empty texts have no spans. ``index`` is an optional precomputed full index of
    these documents from :func:`build_trigram_index`.
    """
    full_scan_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]

    def find_spans(text: str, rule_ids: list[int] | None) -> list[tuple]:
        matches = [
            (start, i, end)
            for i in full_scan_rule_ids + (rule_ids or [])
            for start, end in rules[i].spans(text)
        ]
        return [
            (rules[rule_id].kind, start, end) for start, rule_id, end in sorted(matches)
        ]

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans = map(find_spans, batch["text"].to_pylist(), batch["rules"].to_pylist())
        return {"doc_id": batch["doc_id"], "spans": pa.array(list(spans), _SPANS_TYPE)}

    index = (
        build_trigram_index(docs, _collect_rule_trigrams(rules))
        if index is None
        else index
    )
    texts_with_rules = join_findings(
        select_keyed_texts(docs),
        scratch.stage(find_candidate_docs(index, rules)),
        "left",
    ).drop("text_hash")
    return map_texts(
        texts_with_rules,
        scan_batch,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )
