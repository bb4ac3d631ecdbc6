"""Schedule contacts for queued customers, subject to each channel's daily capacity."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

from callsheet.functions.expressions import literal
from callsheet.functions.frames import extend, project
from callsheet.operators.contact_queue import RANK, top_account_per_customer
from callsheet.operators.rules import RULE_VALUE
from callsheet.operators.windows import POSITION, OrderedGroups
from callsheet.scratch import materialize

CHANNEL = "channel_recommendation"
DAILY_CAPACITY = MappingProxyType(
    {"sms": 100, "call": 40, "field_visit": 8, "legal": 3}
)


def schedule_contacts(
    queue_df: DataFrame, capacity: Mapping[str, int] = DAILY_CAPACITY
) -> DataFrame:
    """Schedule each customer once, on the first working day their channel has capacity.

    Within a channel, customers are scheduled in rank order. Day 1 is a Monday, and ``day_offset``
    includes weekends. Every channel used in the queue must have a positive capacity.
    """
    customers_df = top_account_per_customer(queue_df, CHANNEL, RULE_VALUE)
    ranked_df = OrderedGroups.of(
        materialize(customers_df), [CHANNEL], [RANK]
    ).accumulate()
    map_entries = ", ".join(
        f"{literal(channel)}, {limit}"
        for channel, limit in capacity.items()
        if limit > 0
    )
    error_expr = (
        f"raise_error('There is no daily capacity for the channel ' || {CHANNEL})"
    )
    capacity_expr = (
        f"coalesce(try_element_at(map({map_entries}), {CHANNEL}), {error_expr})"
    )
    return project(
        extend(ranked_df, days_before=f"({POSITION} - 1) div {capacity_expr}"),
        *customers_df.columns,
        working_day="days_before + 1",
        day_slot=f"({POSITION} - 1) % {capacity_expr} + 1",
        day_offset="days_before div 5 * 7 + days_before % 5",
    )
