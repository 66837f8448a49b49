from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from spend_ledger.llm.stages import summarize_stages, run_stages
from spend_ledger.session import Scratch
from tests.llm.corpora import assert_extra_columns_kept, as_multiset, make_documents

ROWS = [(1, "one"), (2, "zwölf"), (3, None), (4, "four")]


def make_drop_stage(doc_id: int, calls: list):
    def stage(spark, docs, data_dir):
        calls.append(doc_id)
        return Scratch.of_job(spark).stage(docs).filter(col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    docs, calls = make_documents(spark, ROWS), []
    failing_stage = "without_4", lambda spark, docs, data_dir: docs.filter(
        assert_true(col("doc_id") < 4, "stop").isNull()
    )
    with pytest.raises(Exception, match="stop"):
        run_stages(docs, [make_drop_stage(1, calls), failing_stage], "", str(tmp_path))
    stages = [make_drop_stage(1, calls), make_drop_stage(4, calls)]
    output_paths = run_stages(docs, stages, "", str(tmp_path))
    assert run_stages(docs, stages, "", str(tmp_path)) == output_paths
    assert calls == [1, 4]
    result_df = spark.read.parquet(output_paths["without_4"])
    assert as_multiset(result_df.select("doc_id", "text")) == as_multiset(ROWS[1:3])
    assert_extra_columns_kept(result_df)


def test_stage_reruns_when_upstream_stage_changes(spark, tmp_path):
    docs, calls = make_documents(spark, ROWS), []
    run_stages(
        docs, [make_drop_stage(1, calls), make_drop_stage(4, calls)], "", str(tmp_path)
    )
    output_paths = run_stages(
        docs,
        [
            make_drop_stage(1, calls),
            make_drop_stage(2, calls),
            make_drop_stage(4, calls),
        ],
        "",
        str(tmp_path),
    )
    assert calls == [1, 4, 2, 4]
    assert as_multiset(
        spark.read.parquet(output_paths["without_4"]).select("doc_id")
    ) == as_multiset([(3,)])


def test_stage_summary_counts_rows_and_bytes(spark):
    docs = make_documents(spark, ROWS)
    summary_df = summarize_stages(
        {"raw": docs, "none": docs.filter("doc_id > 9"), "ids": docs.select("doc_id")}
    )
    assert [tuple(row) for row in summary_df.collect()] == [
        ("raw", 4, 13),
        ("none", 0, 0),
        ("ids", 4, None),
    ]


@pytest.fixture
def short_pipeline(spark, tmp_path, monkeypatch) -> str:
    make_documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1, []), make_drop_stage(4, [])]
    )
    return str(tmp_path)


def test_pipeline_keeps_only_final_output_in_shared_dir(
    spark, short_pipeline, monkeypatch
):
    shared_dir = Path(short_pipeline, "shared")
    monkeypatch.setattr("spend_ledger.session.shared_folder", lambda _: str(shared_dir))
    assert as_multiset(
        corpus_pipeline.run(spark, short_pipeline).select("doc_id")
    ) == as_multiset([(2,), (3,)])
    assert len(list(shared_dir.rglob("_SUCCESS"))) == 1


def test_cli_prints_final_output_path(spark, short_pipeline, capsys):
    corpus_pipeline.main(
        ["--tables", short_pipeline, "--output", f"{short_pipeline}/out"], spark
    )
    output_path = capsys.readouterr().out.split()[-1]
    assert as_multiset(spark.read.parquet(output_path).select("doc_id")) == as_multiset(
        [(2,), (3,)]
    )
