"""Verify that sink writes are atomic, idempotent and within the file size limit."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    connect_duckdb,
    create_df,
    to_row_multiset,
    read_text_lines,
    list_visible_files,
)
from tillstream.plans.logs import late_log_repair, sink_compaction
from tillstream.plans.totals import saved_totals_merge
from tillstream.plans.windows import window_totals_backfill
from tillstream.schemas import schema_of
from tillstream.sinks import compaction
from tillstream.sinks.batches import BatchTable
from tillstream.sinks.tables import save_table
from tillstream.sinks.text import TextLog
from tillstream.sinks.upsert import UpsertTable
from tillstream.sources.tables import read_sink_lines

COUNTS_SCHEMA = schema_of("user_id", "txn_count")
LINES_SCHEMA = "hour_folder string, line_no bigint, line string"


@pytest.fixture
def half_failing(spark):
    """Return a counts DataFrame whose last task fails while the other tasks write their files."""
    count_expr = when(col("id") < 7, col("id")).otherwise(raise_error("disk full"))
    return spark.range(8, numPartitions=8).select(
        lit("ann").alias("user_id"), count_expr.alias("txn_count")
    )


def test_batch_write_is_atomic_and_idempotent(spark, folder, half_failing):
    table = BatchTable(folder, COUNTS_SCHEMA)
    with pytest.raises(PySparkException, match="disk full"):
        table.write(half_failing, 0)
    assert table.read().count() == 0
    for count in (1, 2):
        table.write(create_df(spark, [("ann", count)], COUNTS_SCHEMA), 0)
    assert to_row_multiset(table.read()) == {("ann", 1, 0): 1}


def test_expire_retains_batches_from_earlier_runs(spark, folder):
    df = create_df(spark, [("ann", 1)], COUNTS_SCHEMA)
    table = BatchTable(folder, COUNTS_SCHEMA)
    BatchTable(folder, COUNTS_SCHEMA).write(df, 0)
    table.write(df, 1)
    table.write(df, 2)
    table.expire(before=2)
    assert table.batch_ids() == [0, 2]


def test_save_table_overwrites_atomically(spark, folder, half_failing):
    for count in (1, 2):
        save_table(create_df(spark, [("ann", count)], COUNTS_SCHEMA), folder, "counts")
    with pytest.raises(PySparkException, match="disk full"):
        save_table(half_failing, folder, "counts")
    assert to_row_multiset(spark.read.parquet((folder / "counts").path)) == {
        ("ann", 2): 1
    }


def test_upsert_is_idempotent_across_compactions(spark, folder):
    table = UpsertTable(folder, COUNTS_SCHEMA, ["user_id"], fold_every=2)
    expected = {}
    for batch_id, user in enumerate(["ann", None, "bob", None, "ann"]):
        table.upsert(create_df(spark, [(user, batch_id)], COUNTS_SCHEMA), batch_id)
        for replayed_batch_id in (0, batch_id):
            table.upsert(
                create_df(spark, [(user, -1)], COUNTS_SCHEMA), replayed_batch_id
            )
        expected[user] = batch_id
        assert to_row_multiset(table.read()) == Counter(expected.items())


def test_upsert_table_can_be_read_as_of_previous_batch(spark, folder):
    table = UpsertTable(
        folder,
        COUNTS_SCHEMA,
        ["user_id"],
        fold_every=2,
        merges=[F.sum("txn_count").alias("txn_count")],
    )
    for batch_id in range(4):
        table.upsert(
            create_df(spark, [("ann", batch_id), ("bob", 9)], COUNTS_SCHEMA), batch_id
        )
    assert to_row_multiset(table.read(through=2)) == {("ann", 3): 1, ("bob", 27): 1}
    assert to_row_multiset(table.read()) == {("ann", 6): 1, ("bob", 36): 1}


def test_upsert_and_compaction_do_not_read_or_rewrite_earlier_files(
    spark, folder, tmp_path
):
    table = UpsertTable(folder, COUNTS_SCHEMA, ["user_id"], fold_every=3)
    for batch_id in range(3):
        table.upsert(create_df(spark, [(f"old{batch_id}", 1)], COUNTS_SCHEMA), batch_id)
    original_contents = {
        file: file.read_bytes() for file in list_visible_files(tmp_path)
    }
    for file in original_contents:
        file.write_bytes(b"made unreadable for the test")
    for batch_id in range(3, 6):
        table.upsert(create_df(spark, [("new", batch_id)], COUNTS_SCHEMA), batch_id)
    assert to_row_multiset(
        spark.read.parquet(str(tmp_path / "tier=1" / "batch_id=5"))
    ) == {("new", 5): 1}
    for file, content in original_contents.items():
        assert file.read_bytes().startswith(b"made unreadable")
        file.write_bytes(content)
    assert sorted(to_row_multiset(table.read())) == [
        ("new", 5),
        ("old0", 1),
        ("old1", 1),
        ("old2", 1),
    ]


def test_failed_rerun_preserves_repaired_counts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    repaired_df = late_log_repair(spark, awkward_dir, str(tmp_path))
    original_upsert = UpsertTable.upsert
    crash_snapshots = []

    def upsert_then_fail(table: UpsertTable, *args) -> None:
        original_upsert(table, *args)
        crash_snapshots.append(to_row_multiset(table.read()))
        raise OSError("made-up outage")

    monkeypatch.setattr(UpsertTable, "upsert", upsert_then_fail)
    with pytest.raises(OSError, match="made-up outage"):
        late_log_repair(spark, awkward_dir, str(tmp_path))
    assert repaired_df.filter(
        "late_count > 0 AND logged_count > 0"
    ).count() and crash_snapshots == [to_row_multiset(repaired_df)]


@pytest.mark.parametrize("compacting", [False, True])
def test_long_lines_in_one_partition_do_not_shrink_files_in_another(
    spark, folder, tmp_path, compacting
):
    rows = [("short", n, f"{n:019}") for n in range(4_500)] + [
        ("long", n, "x" * 2_999) for n in range(100)
    ]
    lines_df = create_df(spark, rows, LINES_SCHEMA).coalesce(1)
    if compacting:
        compaction.compact(
            lines_df.selectExpr("*", "'a' AS sink", "1 AS run_id", "'f' AS file_name"),
            folder,
            20_000,
        )
    else:
        TextLog(folder, max_file_bytes=20_000).write(lines_df, 0, ["line_no"])
    files = list_visible_files(tmp_path)
    assert Counter("short" if "=short" in str(file) else "long" for file in files) == {
        "short": 5,
        "long": 18,
    }
    assert max(file.stat().st_size for file in files) <= 20_000
    assert read_text_lines(tmp_path) == [line for *_, line in sorted(rows)]


def test_text_log_rolls_over_at_size_limit_and_preserves_order(spark, folder, tmp_path):
    rows = [
        (f"h{n // 200}", n, f"{n:04} " + "é" * (150 if n % 97 == 0 else 5))
        for n in range(400)
    ]
    log = TextLog(folder, max_file_bytes=2_000)
    for _ in range(2):
        log.write(
            create_df(spark, rows[::-1], LINES_SCHEMA).coalesce(1), 0, ["line_no"]
        )
    assert max(file.stat().st_size for file in list_visible_files(tmp_path)) <= 2_000
    for hour in ("h0", "h1"):
        assert read_text_lines(tmp_path / f"hour_folder={hour}") == [
            line for row_hour, _, line in rows if row_hour == hour
        ]


def _committed_lines(data_dir: str) -> dict[tuple, list[tuple]]:
    rows = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT sink, hour_folder, run_id, file_name, line_no, line FROM sink_lines "
        "WHERE NOT starts_with(file_name, '.') ORDER BY ALL"
    )
    lines_by_partition = defaultdict(list)
    for sink, hour, run_id, file_name, _, line in rows.fetchall():
        lines_by_partition[sink, hour].append(((run_id, file_name), line))
    return lines_by_partition


def test_compaction_keeps_every_committed_line_once_and_in_order(
    spark, data_dir, tmp_path
):
    sink_compaction(spark, data_dir, str(tmp_path))
    report_df = sink_compaction(spark, data_dir, str(tmp_path))
    expected = Counter()
    for (sink, hour), rows in _committed_lines(data_dir).items():
        files, lines = zip(*rows)
        assert read_text_lines(
            tmp_path / "compacted" / f"sink={sink}" / f"hour_folder={hour}"
        ) == list(lines)
        expected[
            sink,
            hour,
            len(set(files)),
            len(lines),
            sum(len(line.encode()) + 1 for line in lines),
            1,
        ] += 1
    assert to_row_multiset(report_df) == expected


def test_compaction_splits_large_partition_into_multiple_files(
    spark, stored_dir, folder, tmp_path
):
    report = compaction.compact(
        read_sink_lines(spark, stored_dir), folder, max_file_bytes=5_000
    ).collect()
    assert max(row.written_files for row in report) > 1
    assert all(row.written_files <= row.byte_count / 3_500 + 1 for row in report)
    assert max(file.stat().st_size for file in list_visible_files(tmp_path)) <= 5_000
    assert read_text_lines(tmp_path) == [
        line for rows in _committed_lines(stored_dir).values() for _, line in rows
    ]


def test_compaction_publishes_nothing_when_lines_are_missing(
    spark, awkward_dir, folder, tmp_path, monkeypatch
):
    original_write = compaction._write_folders
    monkeypatch.setattr(
        compaction,
        "_write_folders",
        lambda df, *args: original_write(df.filter("line_no > 1"), *args),
    )
    with pytest.raises(OSError, match="does not match its input"):
        compaction.compact(read_sink_lines(spark, awkward_dir), folder)
    assert list_visible_files(tmp_path) == []


@pytest.mark.parametrize(
    "plan", [late_log_repair, saved_totals_merge, window_totals_backfill]
)
def test_rerun_into_same_output_folder_is_idempotent(
    spark, awkward_dir, tmp_path, plan
):
    first_result = to_row_multiset(plan(spark, awkward_dir, str(tmp_path)))
    assert to_row_multiset(plan(spark, awkward_dir, str(tmp_path))) == first_result
