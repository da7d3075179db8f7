"""Tests for the CLI, the full report and the storage paths of intermediate results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pytest import approx

from statloom import workspace
from statloom.cli import main
from statloom.plans.exports import store_sales_profile
from statloom.plans.full_report import run_all_analyses
from statloom.plans.income_sql import INCOME_GENDER_INDEPENDENCE
from statloom.plans.measurements import bootstrap_mean_test
from statloom.plans.registry import all_jobs
from statloom.plans.sales_relations import resample_rows
from statloom.session import task_count
from statloom.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_list_command_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_command_passes_parameters_and_writes_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["run", "resample_rows", odd_dir, "--set", "seed=7", "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path), resample_rows(spark, odd_dir, seed=7)
    )


def test_run_command_rejects_unknown_parameter(capsys, odd_dir):
    with pytest.raises(SystemExit):
        main(["run", "resample_rows", odd_dir, "--set", "sead=7"])
    assert "takes seed" in capsys.readouterr().err


def test_full_report_matches_individual_jobs_on_rerun(spark, empty_dir, odd_dir):
    assert run_all_analyses(spark, empty_dir).count() > 0
    rows = collect_tuples(run_all_analyses(spark, odd_dir))
    assert len({row[:4] for row in rows}) == len(rows)
    assert {step for step, *_ in rows} == set(range(1, 14))

    def get_measures(analysis):
        return {
            measure: value for _, name, _, measure, value in rows if name == analysis
        }

    expected_by_analysis = {
        "sales_profile": store_sales_profile(spark, odd_dir).first().asDict(),
        "mean_test": {"ci_lower": bootstrap_mean_test(spark, odd_dir).first().ci_lower},
        "income_gender_independence": run_sql(
            odd_dir, INCOME_GENDER_INDEPENDENCE
        ).to_pylist()[0],
    }
    for analysis, expected in expected_by_analysis.items():
        actual = [get_measures(analysis)[measure] for measure in expected]
        assert actual == approx([float(value) for value in expected.values()])
    assert (
        spark.table("enriched_store_sales").count()
        == get_measures("sales_profile")["total_rows"]
    )


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_shared_dir():
    session = make_stub_session("yarn", {workspace.CHECKPOINT_DIR: "hdfs:///shared/"})
    first_path, second_path = (
        workspace.new_scratch_path(session, "model") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/model-") and first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_dir(make_stub_session(master, {}))


@pytest.mark.parametrize(
    ("master", "chosen", "tasks"),
    [("local[4]", None, 4), ("yarn", None, 200), ("yarn", "7", 7)],
)
def test_task_count_follows_session_config(master, chosen, tasks):
    conf = SimpleNamespace(get=lambda name, default="200": chosen or default)
    context = SimpleNamespace(master=master, defaultParallelism=4)
    assert task_count(SimpleNamespace(sparkContext=context, conf=conf)) == tasks


def test_readme_example_runs(spark, odd_dir):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    namespace = {"reports": read_table(spark, odd_dir, "store_days")}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL).group(1), namespace)
    assert all(
        namespace[name].count()
        for name in ("boxes", "scored", "test", "by_day", "intervals")
    )
