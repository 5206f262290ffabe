"""End-to-end tests that every stage is applied, clean documents are kept, and edge-case or empty input is handled."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from shelfcast.sources.scratch import materialize
from tests.llm.corpus import (
    write_data_dir,
    documents,
    collect_sorted_ids,
    make_edge_case_documents,
    prose,
    table,
)
from tests.support import simulate_executor_loss

ITEM = prose(7000, 40)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write clean documents 0 to 99, then 30 with a fake insult, a duplicate, a benchmark leak and a fake secret."""
    texts = [prose(n) for n in range(100)] + [
        f"{prose(n)} grox {prose(n + 100)} grox" for n in range(100, 130)
    ]
    texts += [
        prose(0).upper(),
        f"{prose(300)} {ITEM}",
        f"{prose(301)} password: not-a-real-one",
    ]
    labels = table(spark, "labels", [(n, 1, int(n >= 100)) for n in range(10, 125)])
    benchmark = table(spark, "benchmark", [(0, ITEM)])
    tables = {
        "documents": documents(spark, texts),
        "labels": labels,
        "benchmark": benchmark,
    }
    return write_data_dir(tmp_path_factory.mktemp("corpus"), **tables)


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, data_dir), name))


def test_pipeline_cleans_corpus_despite_executor_loss_after_every_checkpoint(
    spark, data_dir, monkeypatch
):
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    mix = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_ids(mix) == [*range(100), 132]
    assert mix.filter("doc_id = 132").first().text == f"{prose(301)} [REDACTED]"


def test_stages_preserve_schema_for_edge_case_rows(spark, data_dir):
    docs = make_edge_case_documents(spark, ITEM)
    results = list(run_stages(spark, docs, data_dir))
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert [df.count() for df in results] == [11, 5, 3, 3, 2]


def test_every_stage_handles_empty_input(spark, data_dir):
    assert all(df.isEmpty() for df in run_stages(spark, documents(spark, []), data_dir))


def test_cli_persists_results_and_ledger_for_later_runs(
    spark, data_dir, tmp_path, capsys
):
    output_dir = tmp_path / "mix"
    ledger_dir = tmp_path / "ledger"
    corpus_pipeline.main([data_dir, str(output_dir), "--ledger-dir", str(ledger_dir)])
    printed_rows = [
        line.split("|")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert [int(cells[3]) for cells in printed_rows[1:]] == [
        133,
        103,
        102,
        101,
        101,
        101,
    ]
    assert spark.read.parquet(str(ledger_dir)).count() == 101

    output_files = set(output_dir.rglob("*"))
    assert collect_sorted_ids(
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    ) == [*range(100), 132]
    assert set(output_dir.rglob("*")) == output_files
