"""Tests for contact scheduling and installment settlement against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from callsheet.functions.frames import project
from callsheet.operators.schedule import schedule_contacts
from callsheet.queries.payments import installment_settlement
from tests import portfolios
from tests.support import collect_by_key, write_staging


def test_schedule_fills_daily_channel_capacity_in_rank_order_and_skips_weekends(
    spark, tiny_slices
):
    queue_df = project(
        spark.range(26),
        sk_id_curr="id % 24",
        priority_rank="id + 1",
        channel_recommendation="if(id % 2 = 0, 'legal', 'sms')",
        expected_recovery_value_proxy="1D",
    )
    schedule = collect_by_key(
        schedule_contacts(queue_df, {"legal": 2, "sms": 100}), "sk_id_curr"
    )
    slots = {id_: tuple(row.values())[-3:] for id_, row in schedule.items()}
    assert len(slots) == 24
    assert [slots[id_] for id_ in (0, 2, 18, 20)] == [
        (1, 1, 0),
        (1, 2, 0),
        (5, 2, 4),
        (6, 1, 7),
    ]
    assert slots[23] == (1, 12, 0)
    with pytest.raises(
        PySparkException, match="no daily capacity for the channel legal"
    ):
        schedule_contacts(queue_df, {"legal": 0, "sms": 100}).collect()


def test_half_cents_round_away_from_zero_and_large_amounts_do_not_overflow(
    spark, tmp_path
):
    # Each case is (amount due, payments, expected amount paid, expected shortfall).
    cases = [
        (100.005, [100.0], 100.0, 0.01),
        (1.0, [0.002, 0.143], 0.15, 0.85),
        (1.0, [-0.002, -0.143], -0.15, 1.15),
        (3e30, [1e30, 5.0], 1e30, 3e30 - 1e30),
        (None, [None], 0.0, 0.0),
    ]
    rows = [
        portfolios.make_payment(
            customer_id, 1, paid=amount_paid, amt_instalment=amount_due
        )
        for customer_id, (amount_due, payments, *_) in enumerate(cases)
        for amount_paid in payments
    ]
    staging = write_staging(tmp_path, {"installments_payments": rows})
    for customer_id, row in collect_by_key(
        installment_settlement(spark, staging), "sk_id_curr"
    ).items():
        assert (row["amount_paid"], row["shortfall"]) == cases[customer_id][2:]
