"""Compare delay tiers with a reference k-means and evaluate the alert risk model on held-out records."""

from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from tests.support import Record, create_df, read_records, to_row_multiset, write_tables
from tillstream.operators import alert_risk, tuning
from tillstream.plans.inactivity import learned_alert_risk
from tillstream.plans.lateness import delay_tiers
from tillstream.rules import INACTIVITY_TIMEOUT_MS


def _reference_k_means(records: list[Record], iterations: int = 50) -> list[tuple]:
    delays = np.clip(
        [record.arrival_ms - record.event_time for record in records], 0, 60_000
    )
    centroids = [0.0, 5_000.0, 20_000.0, 60_000.0]
    for _ in range(iterations):
        assignments = np.abs(delays[:, None] - centroids).argmin(axis=1)
        clusters = [delays[assignments == i].tolist() for i in range(len(centroids))]
        centroids = [
            sum(cluster) / len(cluster) if cluster else centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
    return [
        (
            tier,
            pytest.approx(centroid),
            len(cluster),
            min(cluster, default=None),
            max(cluster, default=None),
        )
        for tier, (centroid, cluster) in enumerate(zip(centroids, clusters), 1)
    ]


def test_delay_tiers_match_reference_k_means(spark, data_dir):
    assert sorted(to_row_multiset(delay_tiers(spark, data_dir))) == _reference_k_means(
        read_records(data_dir)
    )


@pytest.mark.parametrize("passes", [1, 2, 50])
def test_delay_tiers_with_ties_and_an_empty_tier(spark, passes):
    records = [
        Record(n, delay)
        for n, delay in enumerate([-5, 2_500, 2_500, 2_501, 12_500, 12_501, 40_000])
    ]
    tiers_df = tuning.cluster_delays(create_df(spark, records), max_passes=passes)
    assert sorted(to_row_multiset(tiers_df)) == _reference_k_means(records, passes)


def _reference_activity_and_alert_flags(
    records: list[Record],
) -> dict[Record, tuple[bool, bool]]:
    """Map each record with a user ID to two flags: whether the user was still active and whether an alert followed."""
    records_by_user = defaultdict(list)
    flags_by_record = {}
    for record in records:
        if record.user_id is not None:
            records_by_user[record.user_id].append(record)
    for user_records in records_by_user.values():
        gaps = np.diff(
            [-np.inf, *(record.arrival_ms for record in user_records), np.inf]
        )
        timed_out = (gaps > INACTIVITY_TIMEOUT_MS).tolist()
        flags_by_record |= {
            record: (not timed_out[i], timed_out[i + 1])
            for i, record in enumerate(user_records)
        }
    return flags_by_record


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_alert_risk_beats_baseline_on_held_out_records(spark, data_root, size):
    records = read_records(str(data_root / size))
    flags_by_record = _reference_activity_and_alert_flags(records)
    last_ms = records[-1].arrival_ms
    split_ms = (records[0].arrival_ms + last_ms) // 2
    training = [
        flags
        for record, flags in flags_by_record.items()
        if record.arrival_ms <= split_ms - INACTIVITY_TIMEOUT_MS
    ]
    alert_rates = {
        group: mean(alerted for was_active, alerted in training if was_active == group)
        for group in (False, True)
    }
    held_out = {
        record.record_id: flags
        for record, flags in flags_by_record.items()
        if split_ms < record.arrival_ms <= last_ms - INACTIVITY_TIMEOUT_MS
    }

    predictions = learned_alert_risk(spark, str(data_root / size)).collect()
    assert sorted((row.record_id, row.alerted) for row in predictions) == sorted(
        (record_id, flags[1]) for record_id, flags in held_out.items()
    )
    assert all(0 <= row.risk <= 1 for row in predictions)
    baseline_mse = mean(
        (alert_rates[was_active] - alerted) ** 2
        for was_active, alerted in held_out.values()
    )
    assert mean((row.risk - row.alerted) ** 2 for row in predictions) < baseline_mse


@pytest.mark.usefixtures("tiny_slices")
def test_alert_risk_has_no_temporal_leakage(spark, awkward_dir, tmp_path):
    """Reassigning the last records to a new user changes the labels of earlier records but not their risk scores."""
    records = read_records(awkward_dir)
    earlier = records[:-100]
    reassigned = [record._replace(user_id="stranger") for record in records[-100:]]
    original_rows = learned_alert_risk(spark, awkward_dir).collect()
    modified_rows = learned_alert_risk(
        spark, write_tables(tmp_path, txn_records=earlier + reassigned)
    ).collect()
    earlier_rows = [row for row in modified_rows if row.user_id != "stranger"]
    assert {(row.record_id, row.risk) for row in earlier_rows} <= {
        (row.record_id, row.risk) for row in original_rows
    }
    assert not set(earlier_rows) <= set(original_rows)


def test_model_without_training_data_predicts_neutral_risk(spark):
    examples_df = alert_risk.build_labeled_examples(create_df(spark, [Record(1, 0)]))
    assert (
        alert_risk.score(examples_df, alert_risk.train(examples_df.limit(0)))
        .first()
        .risk
        == 0.5
    )
