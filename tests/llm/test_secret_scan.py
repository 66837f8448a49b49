import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spend_ledger.llm import documents as document_joins
from spend_ledger.llm.secret_scan import (
    BASE_RULES,
    RULES,
    find_candidate_docs,
    find_secrets,
    build_trigram_index,
)
from spend_ledger.llm.trigram_queries import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_query,
)
from tests.llm.corpora import as_multiset, make_documents, edge_case_rows

# All credentials below are synthetic test data.
SAMPLES = {
    "assign": 'API_key" = "not-a-real-one',
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "stripe_key": "sk_live_" + "X" * 16,
    "google_key": "AIza" + "X" * 35,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Bearer " + "X" * 20,
    "url_password": "://someone:made-up@",
}


def contains_term(term: TrigramQuery | int, text: str) -> bool:
    if isinstance(term, TrigramQuery):
        return {"all": all, "any": any}[term.needs](
            contains_term(subterm, text) for subterm in term.terms
        )
    return term.to_bytes(3, "big") in text.encode().lower()


def spans_by_row(df):
    return as_multiset(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in df.collect()
    )


def brute_force_scan(text: str | None, rules=RULES) -> tuple:
    spans = [(rule.kind, *span) for rule in rules for span in rule.spans(text or "")]
    return tuple(sorted(spans, key=lambda span: span[1]))


patterns = st.recursive(
    st.sampled_from(
        ["a", "ab", "Bca", "é", ".", "[ab]", "[^a]", r"\b", "[a-z]", "(?=a)", "(?i:ab)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4}", "??"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=1000, deadline=None)
@given(
    patterns,
    st.lists(st.sampled_from(["a", "ab", "AB", "Bca", "b", "é", " "]), max_size=25).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    for match in re.finditer(pattern, text, re.ASCII):
        assert contains_term(build_trigram_query(pattern), match[0])


def test_only_hex_rule_lacks_required_trigrams():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    query = build_trigram_query(BASE_RULES[0].pattern)
    assert (
        contains_term(query, "my APIKEY")
        and contains_term(query, "toke oken")
        and not contains_term(query, "pass the key")
    )


def test_rejected_matches_are_dropped_but_consume_input():
    assign_rule, access_rule, hex_rule = BASE_RULES
    assert assign_rule.spans(
        "token=12345 token=123456 token: token: 123456 ſecret=123456"
    ) == [(12, 24)]
    assert access_rule.spans("AKIA" + "A" * 15 + " AKIA" + "A" * 16) == [(20, 40)]
    assert hex_rule.spans("a" * 23 + "🙂" + "a" * 24) == [(24, 48)]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_indexed_scan_matches_full_scan(spark, scratch, monkeypatch, broadcast_keys):
    monkeypatch.setattr(document_joins, "BROADCAST_KEYS", broadcast_keys)
    rows = [(n, f"🙂 {sample} end") for n, sample in enumerate(SAMPLES.values(), 100)]
    assert [brute_force_scan(text) for _, text in rows] == [
        ((kind, 2, 2 + len(s)),) for kind, s in SAMPLES.items()
    ]
    rows += [
        *edge_case_rows(),
        rows[0],
        (100, rows[1][1]),
        (None, rows[1][1]),
        (200, f"secret={SAMPLES['hex']}"),
    ]
    rows.append((201, "x " * 2_000_000 + SAMPLES["access"]))
    secrets_df = find_secrets(make_documents(spark, rows), scratch)
    assert spans_by_row(secrets_df) == as_multiset(
        (n, brute_force_scan(text)) for n, text in rows
    )


def test_materialized_index_is_reusable_across_rule_sets(spark, scratch):
    rows = [
        (1, "ak"),
        (2, "ia"),
        (3, SAMPLES["access"]),
        (4, "Akia"),
        (5, SAMPLES["hex"]),
    ]
    docs = make_documents(spark, rows).coalesce(1)
    index = scratch.stage(build_trigram_index(docs))
    assert index.filter("doc_id IN (1, 2, 4)").count() == 2
    assert {
        row.doc_id: row.rules for row in find_candidate_docs(index, RULES).collect()
    } == {3: [1], 4: [1]}
    for rules in (BASE_RULES[1:2], BASE_RULES[2:]):
        secrets_df = find_secrets(docs, scratch, rules, index)
        assert spans_by_row(secrets_df) == as_multiset(
            (n, brute_force_scan(text, rules)) for n, text in rows
        )
