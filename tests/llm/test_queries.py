"""Tests for the predefined queries and the corpus pipeline on sample and empty tables."""

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spend_ledger.llm import queries
from spend_ledger.llm.secret_scan import BASE_RULES
from tests.llm.corpora import (
    assert_extra_columns_kept,
    as_multiset,
    make_documents,
    edge_case_rows,
    random_text,
)
from tests.llm.test_byte_pairs import build_tiktoken_encoding
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_quality import reference_counts
from tests.llm.test_secret_scan import brute_force_scan

SCHEMAS = {
    queries.byte_pair_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.near_duplicates: "n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.repeated_lines: "text:string,n_lines_removed:bigint",
    queries.secrets: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.licences: "canonical_sha256:string,whole_text_licence:string,licences:array<string>",
    queries.shard_manifest: "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    queries.token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.benchmark_leaks: "item_id:bigint,score:bigint,similarity:double",
    queries.toxicity: "held_out:boolean,score:double,predicted:int",
    queries.quality: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint",
    corpus_pipeline.run: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string,token_ids:array<int>",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(data_dir: Path, docs=(), labels=(), items=()) -> str:
    tables = {
        "documents": (
            docs,
            {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[tuple[int, str]]:
    return list(
        zip(
            *pq.read_table(
                f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert result.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{SCHEMAS[query]}"
    )
    assert result.collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.licences, queries.shard_manifest],
    ids=lambda query: query.__name__,
)
def test_query_plan_has_no_python_operators(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_round_trip_digests(spark, sample_dir, sample):
    reference = build_tiktoken_encoding(
        Path(os.environ["TOKENIZER_DIR"], queries.BPE_RANKS_FILE).read_bytes()
    )
    encoded = ((n, text, reference.encode_ordinary(text)) for n, text in sample)
    expected = as_multiset(
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for n, text, ids in encoded
    )
    assert as_multiset(queries.byte_pair_round_trip(spark, sample_dir)) == expected


def test_near_duplicates(spark, sample_dir, sample):
    assert as_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_clusters(sample, 2)


def test_secrets(spark, sample_dir, sample):
    expected = []
    for n, text in sample:
        spans = brute_force_scan(text, BASE_RULES)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        expected.append((n, *counts, sha256(serialized_spans), serialized_spans))
    assert as_multiset(queries.secrets(spark, sample_dir)) == as_multiset(expected)


def test_detects_all_licence_notices(spark, sample_dir, sample):
    detected_ids = {
        row.doc_id
        for row in queries.licences(spark, sample_dir).collect()
        if row.licences
    }
    assert detected_ids == {
        n for n, text in sample if "icense" in text or "All rights reserved." in text
    }


def test_shard_manifest(spark, sample_dir, sample):
    result = queries.shard_manifest(spark, sample_dir)
    expected = as_multiset(
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for n, text in sample
    )
    assert as_multiset(result.drop("shard", "slot")) == expected
    assert as_multiset(result.select("slot", "shard")) == as_multiset(
        divmod(i, 24) for i in range(len(sample))
    )


def test_token_counts(spark, sample_dir, sample):
    reference = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.WORD_TOKENIZER_FILE}"
    )
    counts = map(
        len,
        reference.encode_batch([text for _, text in sample], add_special_tokens=False),
    )
    expected = as_multiset(
        (n, len(text.encode()), count, count > 2048)
        for (n, text), count in zip(sample, counts)
    )
    assert as_multiset(queries.token_counts(spark, sample_dir)) == expected


def test_quality_matches_reference_counts_and_labels(spark, sample_dir, sample):
    result = queries.quality(spark, sample_dir)
    assert as_multiset(result.drop("kept", "log_ratio")) == as_multiset(
        (n, *reference_counts(text)) for n, text in sample
    )
    labelled_rows = result.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        queries.toxicity(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.8
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.02
    )


def test_each_pipeline_stage_removes_expected_documents(spark, scratch, tmp_path):
    rng = random.Random(5)
    clean_texts = [random_text(rng, 200) for _ in range(20)]
    item = random_text(rng, 30)
    footer = random_text(rng, 12)
    injected_docs = {
        100: random_text(rng, 30_000).replace(" ", " | "),
        101: clean_texts[0],
        102: clean_texts[1] + " more",
        103: f"{random_text(rng, 100)} {item} {random_text(rng, 100)}",
        104: f"{random_text(rng, 100)}\n{footer}",
        105: f"{random_text(rng, 100)}\n{footer}",
    }
    rows = [
        *edge_case_rows(),
        *enumerate(clean_texts, 50),
        (52, clean_texts[2]),
        (None, random_text(rng, 100)),
        *injected_docs.items(),
    ]
    data_dir = write_corpus(
        tmp_path, labels=[(n, 1, 0) for n in range(50, 60)], items=[(1, item)]
    )
    docs, removed_by_stage = make_documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = as_multiset(docs.select("doc_id")), scratch.stage(
            stage(spark, docs, data_dir)
        )
        removed_by_stage.append(input_ids - as_multiset(docs.select("doc_id")))
        assert_extra_columns_kept(docs)
    low_quality_ids = [(100,), *[row[:1] for row in edge_case_rows()]]
    assert removed_by_stage == [
        as_multiset(low_quality_ids),
        as_multiset([(101,)]),
        as_multiset([(52,), (102,)]),
        as_multiset([(103,)]),
    ]
    assert [row.doc_id for row in docs.collect() if footer in row.text] == [104]
    encoded_df = corpus_pipeline.tokenize(spark, docs, data_dir)
    expected_digests = as_multiset(
        (row.doc_id, sha256(row.text)) for row in docs.collect()
    )
    assert (
        as_multiset(encoded_df.select("doc_id", "decoded_sha256")) == expected_digests
    )


def test_recomputes_n_chars_after_line_deduplication(spark, tmp_path):
    line = random_text(random.Random(0), 12)
    data_dir = write_corpus(
        tmp_path,
        [(1, line, len(line)), (2, f"own\n{line}", len(line) + 4), (3, None, None)],
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, queries.read_table(spark, data_dir), data_dir
    )
    assert as_multiset(deduped_df) == as_multiset(
        [(1, line, len(line)), (2, "own", 3), (3, None, None)]
    )
