"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from callsheet.functions.frames import project
from callsheet.operators.estimates import (
    stressed_customer_counts,
    with_approximate_decile,
)
from callsheet.queries.months import MONTHLY_UNION_SQL, approx_stressed_customers
from callsheet.queries.payments import PAYMENT_LATENESS_SQL, approx_delay_percentiles
from callsheet.queries.rule_queue import approx_priority_deciles
from tests.support import collect_by_key, records, run_duckdb_sql, get_sample_data_dir


def test_delay_percentiles_are_within_rank_error_bound(spark):
    staging_dir = get_sample_data_dir("sf0.1")
    delays_by_year = defaultdict(list)
    late_payments_sql = f"select days_instalment, late_days from ({PAYMENT_LATENESS_SQL}) where late_days > 0"
    for row in run_duckdb_sql(
        f"{late_payments_sql} order by late_days", staging_dir
    ).to_pylist():
        for year in (row["days_instalment"] // 365, None):
            delays_by_year[year].append(row["late_days"])

    estimates = collect_by_key(approx_delay_percentiles(spark, staging_dir), "due_year")
    assert estimates.keys() == delays_by_year.keys()
    for year, delays in delays_by_year.items():
        assert estimates[year]["late_rows"] == len(delays)
        tolerance = 0.001 * len(delays) + 1
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            estimate = estimates[year][column]
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


def test_delay_percentiles_are_empty_without_late_payments(spark, empty):
    assert approx_delay_percentiles(spark, empty).count() == 0


def test_small_customer_counts_are_exact(spark, messy):
    event_counts = Counter()
    active_by_month = defaultdict(set)
    stressed_by_month = defaultdict(set)
    for row in run_duckdb_sql(MONTHLY_UNION_SQL, messy).to_pylist():
        customer_id, month = row["sk_id_curr"], row["snapshot_month_index"]
        if None not in (customer_id, month):
            event_counts[month] += 1
            active_by_month[month].add(customer_id)
            stressed_by_month[month] |= {customer_id} if row["stress_flag"] else set()

    def get_stressed_12m(month):
        return set().union(*(stressed_by_month[month + offset] for offset in range(12)))

    assert {
        tuple(row) for row in approx_stressed_customers(spark, messy).collect()
    } == {
        (
            month,
            count,
            len(active_by_month[month]),
            len(stressed_by_month[month]),
            len(get_stressed_12m(month)),
        )
        for month, count in event_counts.items()
    }


def test_large_customer_counts_are_within_tolerance_and_ignore_duplicates(spark):
    statements_df = project(
        spark.range(400_000),
        sk_id_curr="id",
        snapshot_month_index="id % 2",
        stress_flag="if(id % 8 < 2, 1, 0)",
        copies="1L",
    )
    estimates = collect_by_key(
        stressed_customer_counts(statements_df).drop("event_count"),
        "snapshot_month_index",
    )
    exact_counts = {
        "active_customers": 2e5,
        "stressed_customers": 5e4,
        "stressed_customers_12m": 1e5,
    }
    assert all(
        abs(estimates[0][column] / count - 1) < 0.03
        for column, count in exact_counts.items()
    )

    with_duplicates_df = stressed_customer_counts(
        statements_df.union(statements_df).repartition(5)
    )
    assert (
        collect_by_key(with_duplicates_df.drop("event_count"), "snapshot_month_index")
        == estimates
    )


def assert_approx_deciles(rows, score_column):
    rows.sort(key=lambda row: -row[score_column])
    deciles = [row["approx_decile"] for row in rows]
    assert deciles == sorted(deciles) and set(deciles) <= set(range(1, 11))
    score_counts = Counter(row[score_column] for row in rows)
    assert len({(row[score_column], row["approx_decile"]) for row in rows}) == len(
        score_counts
    )
    for decile in range(1, 10):
        rank_error = abs(bisect_right(deciles, decile) - decile * len(rows) / 10)
        assert rank_error <= 0.001 * len(rows) + max(score_counts.values()) + 1


def test_approximate_deciles_on_large_input(spark):
    scores_df = project(spark.range(50_000), score="round(exp(hash(id) / 1e9), 4)")
    assert_approx_deciles(records(with_approximate_decile(scores_df, "score")), "score")


def test_approximate_deciles_on_portfolio(spark, messy):
    assert_approx_deciles(
        records(approx_priority_deciles(spark, messy)), "priority_score_baseline"
    )
