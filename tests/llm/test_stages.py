"""Test that an interrupted run resumes after its last completed stage and reports each stage's output size."""

import pytest
from pyspark.errors import SparkRuntimeException

from shelfcast.llm.stages import StagedRun
from tests.llm.corpus import write_data_dir, documents, collect_sorted_ids, table


def make_filter_stage(condition, calls):
    def stage(spark, docs_df, data_dir):
        calls.append(condition)
        return docs_df.filter(condition)

    return stage


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        (0, "é", "xx", "web", 1),
        (1, None, None, "web", None),
        (2, "abc", "xx", None, 3),
        (3, "", "xx", "web", 0),
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"), documents=table(spark, "documents", rows)
    )


def test_resume_after_write_failure_reruns_only_failed_stage(spark, data_dir, tmp_path):
    calls = []
    failing_condition = "assert_true(doc_id < 3) IS NULL"

    def run_pipeline(second_condition):
        stages = [
            ("first", make_filter_stage("doc_id > 0", calls)),
            ("second", make_filter_stage(second_condition, calls)),
        ]
        return StagedRun(spark, stages, data_dir, str(tmp_path)).result()

    with pytest.raises(SparkRuntimeException):
        run_pipeline(failing_condition)
    assert (
        collect_sorted_ids(run_pipeline("doc_id < 3"))
        == collect_sorted_ids(run_pipeline("doc_id < 3"))
        == [1, 2]
    )
    assert calls == ["doc_id > 0", failing_condition, "doc_id < 3"]


def test_funnel_counts_rows_and_bytes_by_source(spark, data_dir, tmp_path):
    stages = [
        ("some", make_filter_stage("doc_id < 2", [])),
        ("none", make_filter_stage("false", [])),
    ]
    funnel_df = StagedRun(spark, stages, data_dir, str(tmp_path)).funnel()
    assert funnel_df.collect() == [
        (0, "input", "web", 3, 2),
        (0, "input", None, 1, 3),
        (1, "some", "web", 2, 2),
    ]


def test_rejects_output_dir_from_run_with_different_input_or_stages(
    spark, data_dir, tmp_path
):
    stages = [("all", make_filter_stage("true", []))]
    output_dir = str(tmp_path / "output")
    StagedRun(spark, stages, data_dir, output_dir).result()
    other_data_dir = write_data_dir(tmp_path, documents=documents(spark, ["other"]))
    for run in (
        StagedRun(spark, stages, other_data_dir, output_dir),
        StagedRun(spark, stages * 2, data_dir, output_dir),
    ):
        with pytest.raises(ValueError, match="another run"):
            run.result()
