"""Test that each streaming job matches its batch counterpart after restarts and a batch replay."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from callsheet import Portfolio
from callsheet.functions import frames
from callsheet.functions.frames import (
    build_key_filter,
    project,
    create_small_df,
    union_all,
)
from callsheet.operators import monthly
from callsheet.operators.monthly import MERGE_COLUMNS, STATEMENT_TABLES
from callsheet.plans.catalog import open_warehouse
from callsheet.queries import payments as stated
from callsheet.queries.data_quality import VW_DATA_QUALITY_SUMMARY_SQL
from callsheet.queries.months import FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL
from callsheet.schemas import PAYMENTS, STAGING_TABLES
from callsheet.scratch import materialize
from callsheet.streaming import payments, statements
from callsheet.streaming.feeds import read_feed
from tests import portfolios
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    count_shuffled_rows,
    write_table,
)

PAYMENT_CHECKS_SQL = (
    f"from ({VW_DATA_QUALITY_SUMMARY_SQL}) where table_name = '{PAYMENTS.name}'"
)


@pytest.fixture
def stream(spark, tmp_path):
    """Return a function that runs a job over three micro-batches and returns the final release.

    The second batch's commit log entry is deleted to simulate a crash just after writing the
    output, so that batch is replayed on restart.
    """

    def run(job, table_names, tables=None):
        tables = tables or portfolios.messy()
        warehouse = open_warehouse(spark, tmp_path / "warehouse")
        for batch_id in range(3):
            feeds = {}
            for name in table_names:
                write_table(
                    tmp_path / name / f"{batch_id}.parquet",
                    name,
                    tables[name][batch_id::3],
                )
                feeds[name] = read_feed(spark, tmp_path / name, STAGING_TABLES[name])
            job(feeds, warehouse).awaitTermination()
            if batch_id == 1:
                (commits_dir,) = tmp_path.glob("warehouse/streams/*/progress/commits")
                for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
                    commit_file.unlink()
        return warehouse.current()

    return run


def adapt_payments_job(job, *args):
    return lambda feeds, warehouse: job(feeds[PAYMENTS.name], *args, warehouse)


def test_each_payment_produces_exactly_one_event(stream, messy):
    release = stream(
        adapt_payments_job(payments.append_collection_events), [PAYMENTS.name]
    )
    events_df = release[payments.EVENTS_TABLE]
    sql = f"select {', '.join(events_df.columns)} from ({stated.PAYMENT_EVENTS_SQL})"
    assert_matches_sql(events_df, sql, messy)


def test_behavior_handles_late_arriving_payments(stream, messy):
    behavior_df = stream(adapt_payments_job(payments.track_behavior), [PAYMENTS.name])[
        payments.BEHAVIOR_TABLE
    ]
    behavior_columns = [
        name for name in behavior_df.columns if name.startswith(("sk_", "installment_"))
    ]
    assert_matches_sql(
        project(behavior_df, *behavior_columns),
        stated.MART_INSTALLMENT_BEHAVIOR_SQL,
        messy,
    )
    labels_df = project(behavior_df, "sk_id_curr", *behavior_df.columns[-4:])
    assert_matches_sql(labels_df, stated.MART_RECOVERY_LABELS_SQL, messy)


def test_receipts_deduplicate_payments(stream):
    zero_payments = [
        portfolios.make_payment(1, 1, paid=paid) for paid in (0.0, -0.0, 0.0)
    ]
    rows = [*zero_payments, *portfolios.messy()[PAYMENTS.name]]
    groups = defaultdict(list)
    for row in {
        tuple(row[name] for name in PAYMENTS.types): row for row in rows
    }.values():
        paid_day = row["days_entry_payment"]
        due_day = row["days_instalment"]
        if paid_day is not None:
            late_days = 0.0 if due_day is None else max(paid_day - due_day, 0.0)
            bucket = ["current", "0_30", "31_60", "61_90", "90_plus"][
                min(math.ceil(late_days / 30), 4)
            ]
            groups[int(paid_day // 30 * 30), bucket].append(
                (row["amt_payment"] or 0.0, late_days)
            )

    release = stream(
        adapt_payments_job(payments.track_receipts),
        [PAYMENTS.name],
        {PAYMENTS.name: rows},
    )
    receipts_df = release[payments.RECEIPTS_TABLE]
    expected = [
        (
            *key,
            len(group),
            sum(paid for paid, _ in group),
            max(late_days for _, late_days in group),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        records(receipts_df), [dict(zip(receipts_df.columns, row)) for row in expected]
    )


def test_quality_report_detects_duplicates_across_batches(spark, stream, messy):
    job = adapt_payments_job(payments.track_quality, Portfolio.at(spark, messy).staging)
    assert_matches_sql(
        stream(job, [PAYMENTS.name])[payments.QUALITY_TABLE], PAYMENT_CHECKS_SQL, messy
    )


def test_statement_feeds_merge_into_one_snapshot(spark, stream, messy):
    parent_tables = Portfolio.at(spark, messy).staging
    release = stream(
        lambda feeds, warehouse: statements.track_monthly_snapshot(
            feeds, parent_tables, warehouse
        ),
        STATEMENT_TABLES,
    )
    snapshot_df = release[statements.SNAPSHOT_TABLE].drop(*MERGE_COLUMNS)
    assert_matches_sql(snapshot_df, FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL, messy)


def test_batches_too_large_to_broadcast_produce_same_snapshot(
    spark, stream, messy, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 1)
    parent_tables = Portfolio.at(spark, messy).staging
    release = stream(
        lambda feeds, warehouse: statements.track_monthly_snapshot(
            feeds, parent_tables, warehouse
        ),
        STATEMENT_TABLES,
    )
    snapshot_df = release[statements.SNAPSHOT_TABLE].drop(*MERGE_COLUMNS)
    assert_matches_sql(snapshot_df, FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL, messy)


def test_merges_statements_into_latest_monthly_row_in_one_shuffle(spark, messy):
    statements_df = materialize(Portfolio.at(spark, messy).owned_statements)
    ledger_dfs = (
        monthly.build_monthly_ledger(union_all([statements_df] * copies))
        for copies in (2, 1)
    )
    versions_df = materialize(union_all(ledger_dfs))
    batch_df = statements_df.filter("hash(sk_id_curr) % 2 = 0")
    merged_df = monthly.merge_changed_months(batch_df, versions_df)
    actual = [row.asDict() for row in merged_df.collect()]
    assert_same_rows(
        actual, records(monthly.build_monthly_ledger(union_all([batch_df] * 3)))
    )
    shuffled_count = count_shuffled_rows(merged_df._jdf.queryExecution().executedPlan())
    assert 0 < len(actual) < shuffled_count <= batch_df.count() + versions_df.count()


def test_jobs_share_warehouse_and_create_tables_on_empty_input(spark, empty, tmp_path):
    (tmp_path / "inbox").mkdir()
    feed = read_feed(spark, tmp_path / "inbox", PAYMENTS)
    warehouse = open_warehouse(spark, tmp_path / "warehouse")
    original_conf = spark.conf.getAll
    queries = [
        payments.append_collection_events(feed, warehouse),
        payments.track_behavior(feed, warehouse),
        payments.track_receipts(feed, warehouse),
        payments.track_quality(feed, Portfolio.at(spark, empty).staging, warehouse),
    ]
    for query in queries:
        query.awaitTermination()
    release = warehouse.current()
    for name in (
        payments.EVENTS_TABLE,
        payments.BEHAVIOR_TABLE,
        payments.RECEIPTS_TABLE,
    ):
        assert release[name].isEmpty()
    assert_matches_sql(release[payments.QUALITY_TABLE], PAYMENT_CHECKS_SQL, empty)
    assert spark.conf.getAll == original_conf


def test_batch_respects_byte_limit_and_is_read_once(spark, tmp_path):
    for file_index in range(3):
        rows = [portfolios.make_payment(file_index, number) for number in range(10)]
        write_table(tmp_path / "inbox" / f"{file_index}.parquet", PAYMENTS.name, rows)
    max_batch_bytes = (tmp_path / "inbox" / "0.parquet").stat().st_size * 5 // 2
    feed = read_feed(spark, tmp_path / "inbox", PAYMENTS, max_batch_bytes)
    query = payments.track_behavior(feed, open_warehouse(spark, tmp_path / "warehouse"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [20, 10]


def test_duplicate_payments_are_combined_before_shuffle(spark, tmp_path):
    rows = [portfolios.make_payment(1, 1)] * 5_000 + [portfolios.make_payment(2, 1)]
    write_table(tmp_path / "inbox" / "0.parquet", PAYMENTS.name, rows)
    warehouse = open_warehouse(spark, tmp_path / "warehouse")
    query = payments.track_receipts(
        read_feed(spark, tmp_path / "inbox", PAYMENTS), warehouse
    )
    query.awaitTermination()
    assert (
        count_shuffled_rows(query._jsq.streamingQuery().lastExecution().executedPlan())
        == 2
    )
    assert warehouse.current()[payments.RECEIPTS_TABLE].first().payment_count == 2


def test_small_batch_shuffles_only_matching_rows_of_stored_table(spark, tmp_path):
    warehouse = open_warehouse(spark, tmp_path)
    for version in range(3):
        with warehouse.refresh() as refresh:
            updates_df = project(
                spark.range(9_000 >> version), "id", version=str(version)
            )
            refresh.upsert("ledger", updates_df, ["id"])
    filtered_df = warehouse.current().rows_of(
        "ledger", build_key_filter(spark.range(0, 9_000, 4_000), "id")
    )
    assert sorted(filtered_df.collect()) == [(0, 2), (4_000, 1), (8_000, 0)]
    assert count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan()) < 50


@pytest.mark.parametrize("wanted", [[], [None], [70, 90], [None, 70, 90]])
def test_key_filter_pushes_down_range_and_keeps_all_requested_keys(spark, wanted):
    df = materialize(project(spark.range(1_000), id="nullif(id, 0)"))
    filtered_df = build_key_filter(
        create_small_df(spark, "id bigint", zip(wanted)), "id"
    )(df)
    assert {row.id for row in filtered_df.collect()} == set(wanted)
    if 70 in wanted:
        scan = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert "GreaterThanOrEqual(id,70)" in scan.metadata().apply("PushedFilters")
