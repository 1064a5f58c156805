import pytest

from lapsewatch.cli import main
from lapsewatch.sources.sinks import CSV_OPTIONS


@pytest.fixture
def run(spark, small_dir, capsys):
    def run_command(command: str) -> str:
        main([*command.split(), "--data", small_dir])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_csv_training_scoring_and_rollback(run, small, folder):
    small.users.write.options(**CSV_OPTIONS).csv(f"{folder}/users")
    small.orders.drop("loaded_at").write.options(**CSV_OPTIONS).csv(f"{folder}/orders")
    train_cmd = f"train --out {folder} --candidates LogReg --snapshot 2024-12-01"
    csv_train_output = run(
        f"{train_cmd} --users-csv {folder}/users --orders-csv {folder}/orders"
    )
    assert "LogReg" in csv_train_output and csv_train_output == run(train_cmd)

    registry_arg = f"--registry {folder}/models"
    score_cmd = f"score-customers --out {folder} --snapshot 2025-06-30 {registry_arg}"
    assert "\n|2 " in run(score_cmd)
    assert "Version 1 is current" in run(f"roll-back {registry_arg}")
    assert "\n|1 " in run(score_cmd)
    assert "LogReg" in run(f"health {registry_arg}")
    run(f"score-requests typed --out {folder} {registry_arg}")
    monitor_cmd = (
        f"monitor --out {folder}/watch --as-of 2025-06-30 --log {folder}/prediction_log"
    )
    assert "2025-05-01" in run(f"{monitor_cmd} {registry_arg}")
    assert "NULL" in run(f"ingest user --csv {folder}/users --out {folder}/ingested")


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("ingest order", "bad_value"),
        ("backfill --first 2024-03-01 --last 2024-04-01 --resume", "2024-04-01"),
        ("retrain --snapshot 2025-06-01 --candidates LogReg", "is_best"),
        ("score-requests sparse --version 2", "invalid"),
        ("score-requests typed", "bad_fields"),
        ("refresh-snapshot --snapshot 2024-12-01", "churn_30d"),
        ("customer-risk", "ALTO"),
        ("label-outcomes --since 2025-05-01 --as-of 2025-06-30", "BAJO"),
        ("service-report --first 2025-01-05 --last 2025-01-06", "2025-01-06"),
        ("monitor --snapshot 2024-12-01 --as-of 2025-06-30", "sustained_drop"),
        ("maintain --as-of 2025-03-31 --candidates LogReg", "2025-03-01"),
        ("stream typed", "riesgo"),
        ("stream drift --snapshot 2024-12-01", "mean_shift"),
    ],
)
def test_jobs_run_and_print_results(run, folder, command, shown):
    assert shown in run(f"{command} --out {folder}")


def test_queries_can_be_listed_and_run(run):
    assert "roc_auc: The exact area" in run("query")
    assert "RandomForest" in run("query roc_auc")


def test_missing_model_exits_with_error_message(run, folder):
    with pytest.raises(SystemExit, match="No model bundle has been published"):
        run(f"stream sparse --out {folder} --registry {folder}/models")
