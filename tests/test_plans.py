"""Tests for physical plan properties that affect performance at scale but not query results."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from callsheet import Policy, Portfolio
from callsheet.functions.frames import extend, lookup_join, project, summarize
from callsheet.operators import (
    applicants,
    arrears,
    installments,
    monthly,
    quality,
    windows,
)
from callsheet.operators.cleaning import with_cleaning_outcome
from callsheet.operators.windows import OrderedGroups, TrailingMeans
from callsheet.queries import data_quality, rule_queue, scoring
from callsheet.queries.customers import CUSTOMER_LOAN_SQL
from callsheet.queries.directory import QUERIES, STATEMENTS
from callsheet.queries.months import FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL
from callsheet.schemas import APPLICATIONS, BUREAU_BALANCE, PAYMENTS, STAGING_TABLES
from callsheet.streaming.statements import join_owners
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    count_shuffled_rows,
    settings,
    write_staging,
)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_skew_limits(spark, as_if_large):
    """Lower the AQE skew thresholds to kilobytes, with forced skew joins off (Spark's default)."""
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, skew_conf):
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target partition size to 5,000 rows."""
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 5_000)


def get_max_partition_size(df):
    partition_sizes_df = summarize(
        project(df, task="spark_partition_id()"), "task", size="count(*)"
    )
    return max(row.size for row in partition_sizes_df.collect())


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_feature_mart_avoids_python_udfs_and_unscalable_operators(
    spark, messy, as_if_large
):
    plan = get_executed_plan(Portfolio.at(spark, messy).mart_model_features)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_installment_behavior_applies_window_group_limit_before_shuffle(spark, messy):
    plan = get_executed_plan(Portfolio.at(spark, messy).mart_installment_behavior)
    assert re.search(r"WindowGroupLimit .*12, Partial", plan)


def test_unused_history_tables_are_not_scanned(spark, messy, as_if_large):
    plan = get_executed_plan(rule_queue.mart_recovery_score(spark, messy))
    scans = get_scanned_columns(plan)
    assert sum("amt_payment" in scan for scan in scans) == 1
    assert not any(
        {"name_cash_loan_purpose", "organization_type"} & scan for scan in scans
    )


def test_scorecard_prunes_unused_columns_and_avoids_vector_udfs(spark, messy):
    plan = get_executed_plan(scoring.baseline_vs_model(spark, messy))
    assert "UDF" not in plan
    assert not any(
        {"name_cash_loan_purpose", "code_gender"} & scan
        for scan in get_scanned_columns(plan)
    )


def test_queue_ranking_avoids_single_partition(spark, messy, tiny_slices):
    plan = get_executed_plan(Portfolio.at(spark, messy).mart_contact_priority)
    assert "_slice" in plan and "SinglePartition" not in plan


def test_queue_preview_uses_top_k(spark, messy):
    assert "TakeOrderedAndProject(limit=20" in get_executed_plan(
        rule_queue.queue_preview(spark, messy)
    )


def test_quality_report_scans_only_key_columns_and_has_no_joins(spark, messy):
    plan = get_executed_plan(data_quality.vw_data_quality_summary(spark, messy))
    key_cols = {
        "sk_id_curr",
        "sk_id_prev",
        "sk_id_bureau",
        "months_balance",
        "num_instalment_number",
    }
    assert set().union(*get_scanned_columns(plan)) == key_cols
    assert "Join" not in plan


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_lookup_join_uses_skew_join_for_hot_key(spark, small_skew_limits, hot_key):
    df = project(spark.range(60_000), "id", account=f"if(id % 3 = 0, {hot_key}, id)")
    lookup_df = summarize(
        project(spark.range(60_000), account="id"), "account", months="count(*)"
    )
    assert "skew=true" in get_executed_plan(lookup_join(df, lookup_df, "account"))


def make_skewed_tables(spark):
    """Build staging tables in which a third of all statements belong to one account."""

    def make_table(spec):
        key_expr = (
            "if(id % 3 = 0, 7, id)" if spec.name in monthly.STATEMENT_TABLES else "id"
        )
        column_exprs = {
            name: f"cast(hash(id) % 90 as {dtype})"
            for name, dtype in spec.types.items()
        }
        return project(spark.range(60_000), **{**column_exprs, spec.key[0]: key_expr})

    return {name: make_table(spec) for name, spec in STAGING_TABLES.items()}


def test_snapshot_uses_skew_join_for_hot_account(spark, small_skew_limits):
    snapshot_df = Portfolio(
        spark, make_skewed_tables(spark)
    ).fact_account_monthly_snapshot
    assert get_executed_plan(snapshot_df).count("skew=true") == 2


def test_owner_join_partitions_scale_with_row_count(spark, small_tasks):
    tables = make_skewed_tables(spark)
    for name in monthly.STATEMENT_TABLES:
        tables[name] = tables[name].filter(f"{STAGING_TABLES[name].key[0]} != 7")
    statements_df = Portfolio(spark, tables).owned_statements
    assert statements_df.count() == sum(
        tables[name].count() for name in monthly.STATEMENT_TABLES
    )
    assert get_max_partition_size(statements_df) < 6_000


def test_skew_join_applies_alongside_row_count_repartitioning(
    spark, small_skew_limits, small_tasks
):
    snapshot_df = Portfolio(
        spark, make_skewed_tables(spark)
    ).fact_account_monthly_snapshot
    plan = get_executed_plan(snapshot_df)
    assert (plan.count("skew=true"), plan.count("REPARTITION_BY_NUM")) == (2, 2)
    assert snapshot_df.selectExpr("sum(snapshot_event_count)").first()[0] == 180_000


def test_snapshot_matches_sql_with_small_partitions(
    spark, messy, tiny_slices, monkeypatch
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    snapshot_df = Portfolio.at(spark, messy).fact_account_monthly_snapshot
    assert_matches_sql(snapshot_df, FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL, messy)


def make_uniform_tables(spark, owner="id"):
    """Build staging tables of 30,000 accounts, each with one row in every table."""

    def make_table(spec):
        column_exprs = {
            name: f"cast(hash(id) % 90 as {dtype})"
            for name, dtype in spec.types.items()
        }
        id_exprs = {"sk_id_curr": owner, "sk_id_prev": "id", "sk_id_bureau": "id"}
        return project(
            spark.range(30_000),
            **{n: id_exprs.get(n, column_exprs[n]) for n in column_exprs},
        )

    return {name: make_table(spec) for name, spec in STAGING_TABLES.items()}


@pytest.mark.parametrize(
    "name", ["fact_account_monthly_snapshot", "mart_monthly_behavior"]
)
def test_monthly_aggregation_partitions_scale_with_row_count(spark, small_tasks, name):
    aggregated_df = getattr(Portfolio(spark, make_uniform_tables(spark)), name)
    assert aggregated_df.count() == 30_000
    assert get_max_partition_size(aggregated_df) < 2_000


@pytest.mark.parametrize("dealer", ["7", "null"])
def test_skips_repartition_by_customer_when_customer_key_is_skewed(
    spark, small_tasks, dealer
):
    portfolio = Portfolio(
        spark, make_uniform_tables(spark, owner=f"if(id % 2 = 0, {dealer}, id)")
    )
    statements_df = portfolio.owned_statements
    assert (
        monthly.join_owners_and_repartition(statements_df, portfolio.staging)
        is statements_df
    )


def test_monthly_behavior_matches_sql_when_partitioned_by_customer(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    # An empty sample detects no hot keys, so statements are repartitioned by customer.
    monkeypatch.setattr(windows, "SAMPLES_PER_CORE", 0)
    name = "mart_monthly_behavior"
    assert_matches_sql(QUERIES[name](spark, messy), STATEMENTS[name], messy)


def test_installment_sequencing_partitions_scale_with_row_count(spark, small_tasks):
    fact_df = Portfolio(spark, make_uniform_tables(spark)).fact_installment.filter(
        "installment_seq > 0"
    )
    assert fact_df.count() == 30_000
    assert get_max_partition_size(fact_df) < 6_000


def test_fact_installment_matches_sql_with_small_partitions(
    spark, messy, tiny_slices, monkeypatch
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    name = "fact_installment"
    assert_matches_sql(QUERIES[name](spark, messy), STATEMENTS[name], messy)


def test_payment_ledger_partitions_scale_with_row_count(spark, small_tasks):
    plan = get_executed_plan(
        installments.build_payment_ledger(make_uniform_tables(spark)[PAYMENTS.name])
    )
    upstream_plan = plan.rpartition("WindowGroupLimit")[2]
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", upstream_plan
    ) == [("6", "REPARTITION_BY_NUM")]


def test_installment_behavior_matches_sql_with_small_partitions(
    spark, messy, tiny_slices, monkeypatch
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    name = "mart_installment_behavior"
    assert_matches_sql(QUERIES[name](spark, messy), STATEMENTS[name], messy)


def test_duplicate_key_check_partitions_scale_with_row_count(spark, small_tasks):
    plan = get_executed_plan(
        quality.count_duplicate_keys(make_uniform_tables(spark), [PAYMENTS])
    )
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", plan) == [
        ("6", "REPARTITION_BY_NUM")
    ]


@pytest.mark.parametrize("hot_key", ["7D", "null", "if(id % 4 = 0, 0D, -0D)"])
def test_hot_key_is_partially_aggregated_before_shuffle(spark, small_tasks, hot_key):
    df = project(spark.range(60_000), key=f"if(id % 2 = 0, {hot_key}, double(id + 10))")
    key_counts_df = windows.skew_aware_aggregate(df, "key", copies="count(*)")
    assert Counter(row.copies for row in key_counts_df.collect()) == {
        1: 30_000,
        30_000: 1,
    }
    assert (
        count_shuffled_rows(key_counts_df._jdf.queryExecution().executedPlan()) < 30_100
    )
    assert get_max_partition_size(key_counts_df) < 6_000


def test_duplicate_key_check_matches_sql_with_small_partitions(
    spark, messy, tiny_slices, monkeypatch
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    name = "dq_duplicate_keys"
    assert_matches_sql(QUERIES[name](spark, messy), STATEMENTS[name], messy)


def test_rolling_stress_rate_partitions_scale_with_row_count(spark, small_tasks):
    snapshot_df = Portfolio(
        spark, make_uniform_tables(spark)
    ).fact_account_monthly_snapshot
    rolling_df = monthly.compute_rolling_stress_rates(snapshot_df).filter(
        "month_seq_desc = 1"
    )
    assert rolling_df.count() == 30_000
    assert get_max_partition_size(rolling_df) < 2_000


def test_installment_reconciliation_partitions_scale_with_row_count(spark, small_tasks):
    reconciled_df = arrears.reconcile_installments(
        make_skewed_tables(spark)[PAYMENTS.name]
    )
    assert reconciled_df.count() == 60_000
    assert get_max_partition_size(reconciled_df) < 6_000


def test_micro_batch_uses_skew_join_for_hot_account(spark, small_skew_limits):
    accounts_df = project(spark.range(60_000), "id", account_kind="string(id % 1)")
    batch_df = extend(accounts_df, account_id="if(id % 3 = 0, 7, id)")
    owners_df = accounts_df.withColumnRenamed("id", "account_id")
    assert "skew=true" in get_executed_plan(join_owners(batch_df, owners_df))


def test_statements_are_not_broadcast_despite_small_size_estimate(spark, messy):
    statements_df = monthly.build_customer_statements(
        Portfolio.at(spark, messy).staging
    )
    assert "Broadcast" not in get_executed_plan(statements_df)


def test_feature_mart_uses_skew_join_for_hot_applicant_id(spark, small_skew_limits):
    tables = make_skewed_tables(spark)
    for name in monthly.STATEMENT_TABLES:
        tables[name] = tables[name].filter(f"{STAGING_TABLES[name].key[0]} != 7")
    payments_df = tables[PAYMENTS.name].drop("days_entry_payment")
    tables[PAYMENTS.name] = extend(
        payments_df, days_entry_payment="days_instalment + 9"
    )
    applications_df = tables[APPLICATIONS.name].withColumnRenamed("sk_id_curr", "id")
    tables[APPLICATIONS.name] = extend(
        applications_df, sk_id_curr="if(id % 3 = 0, 7, id)"
    )

    policy = Policy(one_account_per_application=True)
    features_df = Portfolio(spark, tables, policy).mart_model_features
    partition_ids_df = project(
        features_df, "sk_id_curr", content="hash(*)", task="spark_partition_id()"
    )
    assert "skew=true" in get_executed_plan(partition_ids_df)
    rows_per_partition = Counter(
        row.task for row in partition_ids_df.collect() if row.sk_id_curr == 7
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_orphan_check_uses_skew_join_for_hot_account(spark, small_skew_limits):
    tables = make_skewed_tables(spark)
    classified_df = with_cleaning_outcome(
        tables[BUREAU_BALANCE.name], BUREAU_BALANCE, tables
    )
    assert "skew=true" in get_executed_plan(classified_df)


def test_parent_ids_are_not_broadcast_despite_small_size_estimate(spark, messy):
    tables = Portfolio.at(spark, messy).staging
    assert "Broadcast" not in get_executed_plan(
        with_cleaning_outcome(tables[PAYMENTS.name], PAYMENTS, tables)
    )


def test_join_fanout_of_heavily_duplicated_id_is_spread_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(applicants, "PAIRS_PER_TASK", 100)
    ids = [7] * 60 + [None] * 30 + [1, 2, 2]
    rows = [
        {"sk_id_curr": id_, "cnt_children": index % 3} for index, id_ in enumerate(ids)
    ]
    staging = write_staging(tmp_path, {"application_train": rows})
    accounts_df = Portfolio.at(spark, staging).accounts
    assert_matches_sql(accounts_df, CUSTOMER_LOAN_SQL, staging)
    partition_sizes_df = summarize(
        project(accounts_df, task="spark_partition_id()"), "task", size="count(*)"
    )
    assert max(row.size for row in partition_sizes_df.collect()) < 60 * 60 / 2


@pytest.mark.parametrize("group", [["sk_id_curr"], ["sk_id_curr", "amt_payment"]])
def test_ordered_groups_use_one_shuffle_and_one_sort(spark, messy, group):
    payments_df = Portfolio.at(spark, messy).staging["installments_payments"]
    means = TrailingMeans("1D", {"short": 3, "long": 12})
    groups = OrderedGroups.of(payments_df, group, ["-days_instalment"])
    plan = get_executed_plan(groups.accumulate({"seen": "1"}, means))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
