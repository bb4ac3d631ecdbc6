"""Parity tests between the built-in queries and their reference SQL, where they have one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from callsheet.operators import applicants
from callsheet.queries import scoring, training
from callsheet.queries.directory import QUERIES, STATEMENTS
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    run_duckdb_sql,
    get_sample_data_dir,
    force_small_slices,
)

SAMPLE_DATA_QUERIES = (
    "fact_installment",
    "mart_model_features",
    "mart_contact_priority",
    "vw_data_quality_summary",
    "current_arrears",
    "cure_projection",
    "cohort_model_metrics",
)
EMPTY_TABLE_QUERIES = (
    "fact_installment",
    "mart_contact_priority",
    "channel_workload",
    "vw_data_quality_summary",
    "dq_null_key_rows",
    "cure_projection",
    "median_label",
    "ranking_metrics",
    "champion_selection",
    "score_distribution",
)


def run_queries_concurrently(spark, query_names, staging):
    """Return a completed future per query. Small queries mostly wait, so threads save minutes."""

    def run_query(name):
        return QUERIES[name](spark, staging).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def messy_results(spark, messy):
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_small_slices(monkeypatch)
        return run_queries_concurrently(spark, STATEMENTS, messy)


@pytest.fixture(scope="module")
def sample_results(spark):
    return run_queries_concurrently(
        spark, SAMPLE_DATA_QUERIES, get_sample_data_dir("sf0.01")
    )


@pytest.fixture(scope="module")
def empty_results(spark, empty):
    return run_queries_concurrently(spark, EMPTY_TABLE_QUERIES, empty)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_messy_data_with_small_slices(messy_results, messy, name):
    assert_same_table(
        messy_results[name].result(), run_duckdb_sql(STATEMENTS[name], messy)
    )


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_matches_sql_on_sample_data(sample_results, name):
    expected = run_duckdb_sql(STATEMENTS[name], get_sample_data_dir("sf0.01"))
    assert_same_table(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", EMPTY_TABLE_QUERIES)
def test_matches_sql_on_empty_tables(empty_results, empty, name):
    assert_same_table(
        empty_results[name].result(), run_duckdb_sql(STATEMENTS[name], empty)
    )


def test_scored_accounts_match_sql_ignoring_timestamp(spark, messy, tiny_slices):
    scored_df = scoring.mart_scored_accounts(spark, messy)
    assert len(scored_df.columns) == 118
    # The SQL has no tie-breaker for a customer's equally scored accounts, so compare ranks separately.
    rank_cols = ["priority_rank", "priority_decile"]
    unranked_df = scored_df.drop("scored_at_utc", *rank_cols)
    ranks_df = scored_df.select(
        "sk_id_curr", "priority_score", "model_score", *rank_cols
    )
    for df in (unranked_df, ranks_df):
        sql = (
            f"select {', '.join(df.columns)} from ({scoring.MODEL_RANKED_ACCOUNTS_SQL})"
        )
        assert_matches_sql(df, sql, messy)


def test_time_split_matches_sql_when_train_and_test_have_both_classes(
    spark, messy, tiny_slices
):
    assert_matches_sql(
        training.time_split(spark, messy), training.CHRONOLOGICAL_SPLIT_SQL, messy
    )


def test_feature_mart_matches_sql_when_duplicate_ids_span_multiple_partitions(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(applicants, "PAIRS_PER_TASK", 1)
    name = "mart_model_features"
    assert_matches_sql(QUERIES[name](spark, messy), STATEMENTS[name], messy)
