"""Tests for managing jobs by name through the Python API and the CLI."""

import os
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Record,
    make_message,
    to_row_multiset,
    read_text_lines,
    write_tables,
)
from tillstream import cli
from tillstream.operators.intake import InvalidMessageError
from tillstream.plans.logs import totals_log_continuity
from tillstream.session import overridden
from tillstream.sources.tables import read_sink_lines
from tillstream.sources.topics import BATCH_ROWS_SETTING
from tillstream.streaming.board import JobBoard
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.manager import JobManager
from tillstream.streaming.totals import RunningTotalsJob
from tillstream.streaming.windows import WindowSummaryJob


def test_one_job_stops_and_resumes_while_another_keeps_running(config, send):
    with JobManager(config) as manager:
        ingest_job = manager.start(IngestJob.name)
        summary_job = manager.start(WindowSummaryJob.name)
        with pytest.raises(ValueError, match="already running"):
            manager.start(IngestJob.name)
        manager.stop(IngestJob.name)
        send(make_message(1, 0), make_message(2, 15_000))
        summary_job.catch_up()
        assert manager.running() == [summary_job]
        assert {
            row.sink: row.line_count for row in manager.sink_report().collect()
        } == {"ingest": 0, "windows": 1}
        manager.start(IngestJob.name).catch_up()
        assert ingest_job.transactions.read().count() == 2
    assert manager.running() == []


def test_rejects_unknown_job_name(config):
    with pytest.raises(ValueError, match="unknown job 'nightly'"):
        JobManager(config).start("nightly")


def test_another_process_can_detect_job_and_request_stop(config, folder):
    external_registry = JobBoard(folder / "running")
    with ThreadPoolExecutor() as pool, IngestJob(config) as job:
        supervisor_future = pool.submit(JobBoard(folder / "running").supervise, [job])
        while not (external_registry.is_running(job.name) or supervisor_future.done()):
            time.sleep(0.05)
        with pytest.raises(ValueError, match="already running"):
            external_registry.await_vacancy(job.name)
        external_registry.request_stop(job.name)
        supervisor_future.result()
        assert not job.is_running
    with pytest.raises(ValueError, match="is not running"):
        external_registry.request_stop(job.name)


def test_restart_waits_for_stale_registry_entry_to_expire(folder):
    entry = (folder / IngestJob.name / "killed").create()
    registry = JobBoard(folder)
    assert registry.is_running(IngestJob.name)
    os.utime(entry.path, (0, time.time() - 28))
    registry.await_vacancy(IngestJob.name)
    assert not registry.is_running(IngestJob.name)


def test_supervise_propagates_job_failure(config, send, folder, monkeypatch):
    monkeypatch.setattr(IngestJob, "process", lambda job, batch: 1 / 0)
    send(make_message(1, 0))
    with IngestJob(config) as job, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        JobBoard(folder / "running").supervise([job])


def test_cli_publish_run_savepoint_and_resume(spark, tmp_path, capsys, console):
    home = tmp_path / "home"

    def run_cli(command: str) -> str:
        cli.execute(spark, [*command.split(), "--home", str(home)])
        return capsys.readouterr().out

    def publish(record: Record) -> None:
        data_dir = write_tables(
            tmp_path / f"data-{record.record_id}", txn_records=[record]
        )
        run_cli(f"publish {data_dir}/txn_records.parquet")

    expected_lines = [
        "user=ann runningCount=1 runningTotal=2.5",
        "user=ann runningCount=2 runningTotal=3.5",
    ]
    publish(Record(1, 10, amount=2.5))
    run_cli("run running_totals_job --once")
    assert console() == expected_lines[:1]
    assert "running_totals_job: stopped, batches 0 to 0" in run_cli("list")
    savepoint = run_cli("savepoint running_totals_job evening").strip()
    publish(Record(2, 20))
    run_cli(
        f"run running_totals_job --once --from-savepoint {savepoint} --checkpoints {home}/resumed"
    )
    assert (
        read_text_lines(home / "output" / "running_totals_job" / "logs")
        == expected_lines
    )


def test_cli_publishes_table_in_batches_ordered_by_arrival(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", txn_records=[Record(n, 1000 - n) for n in range(90)]
    )
    with overridden(spark, {BATCH_ROWS_SETTING: "30"}):
        cli.execute(
            spark,
            ["publish", f"{data_dir}/txn_records.parquet", "--home", str(tmp_path)],
        )
    deliveries = [
        row.delivery
        for row in spark.read.parquet(str(tmp_path / "topic"))
        .orderBy("arrival_ms")
        .collect()
    ]
    assert (
        len(deliveries) == 90
        and deliveries == sorted(deliveries)
        and set(deliveries) == {0, 1, 2}
    )


def test_non_streaming_process_can_read_state_of_running_job(config, send, folder):
    send(make_message(1, 0))
    args = [
        "state",
        RunningTotalsJob.name,
        "--home",
        folder.path,
        "--checkpoints",
        config.checkpoint.path,
    ]
    with JobManager(config) as manager:
        manager.start(RunningTotalsJob.name).catch_up()
        project_root = Path(cli.__file__).parents[1]
        stdout = subprocess.check_output(
            [sys.executable, "-m", "tillstream", *args], cwd=project_root, timeout=300
        )
    assert b"totals: 1 rows" in stdout


def test_cli_plan_writes_output_tables_and_result(spark, awkward_dir, tmp_path):
    cli.execute(
        spark,
        ["plan", "record_lateness", "--data", awkward_dir, "--output", str(tmp_path)],
    )
    result_df, too_late_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "too_late")
    )
    assert result_df.filter("lateness = 'too_late'").count() == too_late_df.count() > 0


def test_continuity_check_detects_reset_in_collected_logs(spark, tmp_path):
    hour_dir = tmp_path / "log" / "2025-02-28--23"
    data_dir = tmp_path / "data"
    hour_dir.mkdir(parents=True)
    for name, counts in {
        "part-0": [1, 2, 1],
        "part-1": [],
        ".part-2.inprogress": [9],
    }.items():
        (hour_dir / name).write_text(
            "\n".join(
                f"user=ann runningCount={count} runningTotal=1.0" for count in counts
            )
        )
    cli.execute(
        spark,
        [
            "collect",
            "totals",
            str(hour_dir.parent),
            str(data_dir / "sink_lines.parquet"),
            "--run-id",
            "7",
        ],
    )
    assert read_sink_lines(spark, str(data_dir)).count() == 3
    discontinuities_df = totals_log_continuity(spark, str(data_dir))
    assert to_row_multiset(discontinuities_df) == {
        (7, "totals/2025-02-28--23/part-0", 3, "ann", 2, 1, "reset"): 1
    }


def test_strict_ingestion_raises_error_from_blocked_partition(spark, awkward_dir):
    with pytest.raises(InvalidMessageError, match="Failed to parse Transaction from: "):
        cli.execute(spark, ["plan", "ingest_or_fail", "--data", awkward_dir])
