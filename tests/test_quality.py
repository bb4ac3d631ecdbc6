"""Tests for data quality checks, and for quarantining against a pure-Python reference."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from callsheet.operators import quality
from callsheet.plans.catalog import open_relations
from callsheet.plans.clean import clean_staging, get_quarantine_table_name
from callsheet.queries import data_quality
from callsheet.schemas import (
    BUREAU_BALANCE,
    POS_CASH_BALANCE,
    STAGING_TABLES,
    TableSpec,
)
from callsheet.sources.staging import MissingColumnsError, conform_to_schema
from tests.support import (
    assert_same_rows,
    frame,
    collect_by_key,
    records,
    write_staging,
)


def test_clean_tables_pass_all_32_checks(spark, worked):
    report = records(data_quality.vw_data_quality_summary(spark, worked))
    assert Counter((row["check_group"], row["status"]) for row in report) == {
        ("row_counts", "pass"): 8,
        ("duplicate_keys", "pass"): 8,
        ("null_key_rows", "pass"): 9,
        ("orphan_keys", "pass"): 7,
    }


def test_null_keys_form_one_duplicate_group_and_count_as_orphans(spark, tmp_path):
    tables = {
        "bureau": [
            {"sk_id_bureau": account_id} for account_id in (1, 1, 1, None, None, 2)
        ],
        "bureau_balance": [
            {"sk_id_bureau": account_id} for account_id in (1, None, 9, 9)
        ],
    }
    report_df = data_quality.vw_data_quality_summary(
        spark, write_staging(tmp_path, tables)
    )
    checks = collect_by_key(
        report_df.filter("table_name like 'bureau%'"), "check_group", "table_name"
    )
    assert checks["duplicate_keys", "bureau"]["failed_rows"] == 2
    assert checks["null_key_rows", "bureau"]["failed_rows"] == 2
    assert checks["orphan_keys", "bureau_balance"]["failed_rows"] == 3


def test_quality_report_supports_custom_table_specs(spark):
    shops_spec = TableSpec("shops", "shop bigint", ("shop",), ("shop",))
    visits_spec = TableSpec(
        "visits", "id bigint, shop bigint", ("id",), ("id",), {"shop": "shops"}
    )
    tables = {
        "shops": frame(spark, shops_spec.schema, [(1,)]),
        "visits": frame(spark, visits_spec.schema, [(1, 1), (2, 5)]),
    }
    (failure,) = quality.filter_failed_checks(
        quality.build_quality_report(tables, [shops_spec, visits_spec])
    ).collect()
    assert tuple(failure) == (
        "orphan_keys",
        "visits",
        "SHOP",
        1,
        "fail",
        "orphan keys detected",
    )


def test_conform_to_schema_matches_columns_by_name_and_casts_types(spark):
    rows = [
        ("x", 1.0, 5e9, " -3 "),
        ("y", math.nan, 1.5, "soon"),
        ("z", 2.5, None, "4.0"),
    ]
    schema = "Extra string, STATUS double, SK_ID_BUREAU double, Months_Balance string"
    raw_df = frame(spark, schema, rows)
    assert [
        tuple(row) for row in conform_to_schema(raw_df, BUREAU_BALANCE).collect()
    ] == [
        ("x", "1", 5_000_000_000, -3),
        ("y", None, None, None),
        ("z", "2.5", None, 4),
    ]
    with pytest.raises(
        MissingColumnsError, match="pos_cash_balance lacks .*sk_id_prev"
    ):
        conform_to_schema(raw_df, POS_CASH_BALANCE)


def compute_expected_outcomes(rows, spec, valid_rows_by_table):
    parent_ids = {
        name: {row[name] for row in valid_rows_by_table[parent]}
        for name, parent in spec.parents.items()
    }
    seen_keys = set()
    for row in sorted(
        rows, key=lambda row: [(value is None, value) for value in row.values()]
    ):
        dedup_key = tuple(row[name] for name in (row if spec.splits_key else spec.key))
        if any(row[name] is None for name in spec.key):
            yield row, "null_key"
        elif any(row[name] not in ids for name, ids in parent_ids.items()):
            yield row, "orphan"
        else:
            yield row, "duplicate" if dedup_key in seen_keys else "kept"
            seen_keys.add(dedup_key)


def test_quarantine_cascades_to_child_tables_and_cleaning_is_idempotent(
    spark, messy, tiny_slices, tmp_path
):
    counts = collect_by_key(
        clean_staging(spark, messy, tmp_path / "once"), "table_name", "outcome"
    )
    raw_tables = open_relations(spark, messy)
    cleaned_tables = open_relations(spark, tmp_path / "once")
    assert len(counts) == 32

    valid_rows_by_table = {}
    for name, spec in STAGING_TABLES.items():
        outcomes = list(
            compute_expected_outcomes(
                records(raw_tables[name]), spec, valid_rows_by_table
            )
        )
        valid_rows_by_table[name] = [
            row for row, outcome in outcomes if outcome == "kept"
        ]
        rejected_rows = [
            {**row, "outcome": outcome}
            for row, outcome in outcomes
            if outcome != "kept"
        ]
        assert_same_rows(records(cleaned_tables[name]), valid_rows_by_table[name])
        assert_same_rows(
            records(cleaned_tables[get_quarantine_table_name(name)]), rejected_rows
        )
        for outcome, expected_count in Counter(
            outcome for _, outcome in outcomes
        ).items():
            assert counts[name, outcome]["row_count"] == expected_count

    rerun_counts_df = clean_staging(
        spark, tmp_path / "once", tmp_path / "twice"
    ).filter("row_count > 0")
    assert {tuple(row) for row in rerun_counts_df.collect()} == {
        (name, "kept", len(rows)) for name, rows in valid_rows_by_table.items()
    }


def test_cleaning_refuses_to_overwrite_staging_tables(spark, worked):
    with pytest.raises(ValueError, match="location of their own"):
        clean_staging(spark, worked, worked)
