"""End-to-end CLI tests, where each job reads the tables written by upstream jobs."""

import pytest

from mainwatch import cli
from mainwatch.operators.validation import RejectedInputError
from tests.support import make_water_main_record

SMALL_MODEL_ARGS = ("--iterations", "6", "--depth", "2")


@pytest.fixture
def run(warehouse):
    def run_job(*arguments):
        before = warehouse.snapshot()
        cli.main([*arguments, "--output", str(warehouse.root)])
        return warehouse.snapshot().names(changed_since=before)

    return run_job


def test_forecast_retrains_only_when_settings_change(run, small_dir):
    forecast_args = ("forecast", "--input", small_dir, *SMALL_MODEL_ARGS)
    assert {"pipes", "model", "exports/risk_map"} <= set(run(*forecast_args))
    assert (
        run(*forecast_args)
        == run("rebuild-tables", "--input", small_dir)
        == ["reports/stage_row_counts"]
    )
    assert {"pipes", "model"} & set(run(*forecast_args, "--seed", "1")) == {"model"}


def test_build_from_downloads_skips_completed_stages_on_rerun(run, small_dir):
    build_args = ("build-from-downloads", "--leak-requests-only", "--input", small_dir)
    assert {"raw_requests_archive", "quarantine/responses", "model_rows"} <= set(
        run(*build_args)
    )
    assert run(*build_args) == ["reports/stage_row_counts"]


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["import-exports"], "raw_requests_current"),
        (["import-exports", "--leak-requests-only"], "raw_requests_current"),
        (["publish-site", "--score-year", "2024"], "exports/risk_list"),
        (["check-values"], "quarantine/bad_values"),
        (["map-tiles", "--zooms", "9", "11"], "exports/map_tiles"),
        (["inspect-storage"], "leftover_paths"),
        (["reload-mains", "--tolerances", "1", "3"], "tracked_pipes"),
        (["merge-requests"], "tracked_leaks"),
        (["export-scores"], "exports/risk_map"),
        (
            [
                "train-balanced",
                "--learning-rate",
                "0.3",
                "--no-overlap-trees",
                *SMALL_MODEL_ARGS,
            ],
            "predictions",
        ),
        (
            ["train-undersampled", "--ratio", "2", *SMALL_MODEL_ARGS],
            "reports/sample_rows_per_label",
        ),
        (
            [
                "train-tuned",
                "--grid",
                '{"learning_rate": [0.1, 0.2]}',
                *SMALL_MODEL_ARGS,
            ],
            "tuning_results",
        ),
        (["stream", "pipe-state"], "pipe_leak_state"),
        (["query", "spatial.audit_pipe_shapes"], "audit_pipe_shapes"),
    ],
)
def test_job_writes_expected_table(run, small_dir, arguments, table):
    assert table in run(*arguments, "--input", small_dir)


def test_strict_mode_rejects_invalid_values_in_imported_files(run, tmp_path):
    # The non-numeric diameter is synthetic test data.
    export_path = tmp_path / "mains.json"
    export_path.write_text(f"[{make_water_main_record(diameter_mm='wide')}]")
    run(
        "import-exports",
        "--files",
        f"distribution_mains={export_path}",
        f"transmission_mains={export_path}",
    )
    with pytest.raises(RejectedInputError, match="wide"):
        run("clean-mains", "--strict")


def test_show_prints_table_location_after_compaction(spark, run, warehouse, capsys):
    for _ in range(2):
        with warehouse.transaction() as tx:
            tx.append("numbers", spark.range(3))
    assert run("compact", "numbers") == ["numbers"]
    capsys.readouterr()
    assert run("show") == []
    assert capsys.readouterr().out.split() == [
        "numbers",
        *warehouse.snapshot().folders("numbers"),
    ]
