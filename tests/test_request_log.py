import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_tables_equal, connect
from tests.rows import frame, write_input_file, make_timestamp, collect_sorted_rows
from worthline.operators import request_log
from worthline.queries import monitoring
from worthline.queries.sql import load_sql
from worthline.schemas.bronze import API_RUN_LOG


def test_failure_streaks_are_correct_for_hot_key_split_across_partitions(
    spark, tmp_path, many_partitions
):
    rng = random.Random(2)
    rows = [
        {
            "ticker": rng.choice(["HOT", "hot ", "HOT", "B", None]),
            "run_ts": make_timestamp(1, rng.randrange(3)),
            "success_flag": rng.random() < 0.03,
            "http_status_code": rng.choice([None, 429]),
        }
        for _ in range(900)
    ]
    write_input_file(tmp_path, API_RUN_LOG, rows)
    expected = connect(tmp_path).sql(load_sql("failure_streaks")).to_arrow_table()
    assert_tables_equal(
        monitoring.failure_streaks(spark, str(tmp_path)).toArrow(), expected
    )


@pytest.mark.parametrize("pause", [0.25, 0.7])
def test_pacing_audit_handles_midnight_and_dst_transition(pause):
    rng = random.Random(3)
    base_times = [
        datetime(2024, 9, 29),
        datetime(2024, 9, 29, 3),
        datetime(2024, 9, 30),
    ]
    timestamps = sorted(
        rng.choice(base_times) + timedelta(milliseconds=50 * rng.randrange(-90, 90))
        for _ in range(120)
    )
    timestamps += [
        datetime(2024, 10, 5, 23, 59, 59, 900000),
        datetime(2024, 10, 6, 0, 0, 0, 100000),
    ]
    timestamps += [datetime(2024, 10, 8, 23, 59, 59, 999999)]
    violations_by_date = Counter(
        b.date()
        for a, b in zip(timestamps, timestamps[1:])
        if (b - a).total_seconds() < pause
    )
    minute_counts = Counter(ts.replace(second=0, microsecond=0) for ts in timestamps)
    expected = []
    for date, request_count in sorted(Counter(ts.date() for ts in timestamps).items()):
        peak_minute = max(
            (minute for minute in minute_counts if minute.date() == date),
            key=minute_counts.get,
        )
        expected.append(
            (
                date,
                request_count,
                violations_by_date[date],
                minute_counts[peak_minute],
                peak_minute,
            )
        )

    log_df = frame(API_RUN_LOG, *({"run_ts": ts} for ts in timestamps))
    assert (
        collect_sorted_rows(request_log.audit_request_pacing(log_df, pause)) == expected
    )


def test_coverage_estimates_are_within_tolerance_of_exact_counts(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    exact = sorted(
        connect(dataset_dir).sql(load_sql("exact_ticker_coverage")).fetchall()
    )
    estimated = collect_sorted_rows(
        monitoring.rolling_ticker_coverage(spark, dataset_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)
