"""Staging rows for the tests. All customers, loans and amounts are synthetic."""

from __future__ import annotations

import random
from functools import cache

from callsheet.schemas import STAGING_TABLES

Tables = dict[str, list[dict[str, object]]]

HOT_CUSTOMER_ID = 1
# Too large to represent exactly as a double.
HUGE_ID = 2**62 + 1


def make_payment(
    customer_id: int | None,
    installment_number: int | None,
    late: float | None = 0.0,
    paid: float | None = 100.0,
    **overrides: object,
) -> dict[str, object]:
    """Build a payment row for a monthly installment of 100 on the customer's only loan."""
    due_day = -1000.0 + 30 * (installment_number or 0)
    return {
        "sk_id_curr": customer_id,
        "sk_id_prev": (customer_id or 0) + 100,
        "num_instalment_version": 1.0,
        "num_instalment_number": installment_number,
        "days_instalment": due_day,
        "days_entry_payment": None if late is None else due_day + late,
        "amt_instalment": 100.0,
        "amt_payment": paid,
        **overrides,
    }


def make_example_portfolio() -> Tables:
    """Build a small, hand-written portfolio.

    Customers 1 to 4 have different late payment patterns, 5 never paid and 6 has no installments.
    """
    credit_amounts = {1: 5000.0, 2: 1000.0, 3: 9000.0, 4: 300.0, 5: 2000.0, 6: 2000.0}
    return {
        "application_train": [
            {"sk_id_curr": id_, "amt_credit": credit, "target": id_ % 2}
            for id_, credit in credit_amounts.items()
        ],
        "application_test": [{"sk_id_curr": 7}],
        "previous_application": [
            {"sk_id_curr": id_, "sk_id_prev": id_ + 100} for id_ in credit_amounts
        ],
        "installments_payments": [
            *(make_payment(1, number) for number in range(1, 10)),
            make_payment(1, 10, late=6, paid=60.0),
            make_payment(2, 1, late=45),
            make_payment(2, 2),
            make_payment(3, 1, late=180, amt_instalment=500.0),
            make_payment(4, 1, late=30),
            *(make_payment(4, number) for number in (2, 3, 4)),
            make_payment(5, 1, late=None, paid=None),
        ],
        "bureau": [
            {"sk_id_curr": 3, "sk_id_bureau": 903, "credit_day_overdue": 12},
            {"sk_id_curr": 6, "sk_id_bureau": 906, "credit_day_overdue": 0},
        ],
        "bureau_balance": [{"sk_id_bureau": 906, "months_balance": -1, "status": "C"}],
        "pos_cash_balance": [{"sk_id_prev": 106, "months_balance": -2, "sk_dpd": 0}],
        "credit_card_balance": [
            {
                "sk_id_prev": 102,
                "months_balance": -months_ago,
                "sk_dpd": 9 if months_ago == 4 else 0,
            }
            for months_ago in (1, 2, 3, 4)
        ],
    }


_CATEGORICAL_VALUES = {
    "code_gender": ["F", "M", "XNA", "f", "M "],
    "flag_own_car": ["Y", "N", "y"],
    "flag_own_realty": ["Y", "N", ""],
    "name_contract_type": [
        "Cash loans",
        "Revolving loans",
        "cash loans",
        "",
        "Écrédit",
        "𝐀uto",
    ],
    "name_contract_status": [
        "Approved",
        "Approved",
        "Refused",
        "Lapsed",
        "approved",
        " Refused",
    ],
    "credit_active": ["Active", "Closed", "Sold", "active"],
    "status": [*"000000CCX112345", "x", " 1", "6", "1.0", ""],
}


@cache
def messy(customers: int = 150, seed: int = 7) -> Tables:
    """Generate realistic histories with nulls, exact duplicates, key conflicts and orphan keys."""
    rng = random.Random(seed)
    tables: Tables = {name: [] for name in STAGING_TABLES}

    def random_value(column: str, sql_type: str) -> object:
        if sql_type == "string":
            return rng.choice(
                _CATEGORICAL_VALUES.get(column, [f"{column} {n}" for n in "aAb"] + [""])
            )
        if sql_type == "bigint":
            return (
                -rng.randrange(3000) if column.startswith("days") else rng.randrange(4)
            )
        return rng.choice(
            [0.0, -50.0, *(round(rng.uniform(1, 6e5), 2) for _ in range(8))]
        )

    def add_row(table: str, **overrides: object) -> None:
        defaults = {
            name: random_value(name, sql_type)
            for name, sql_type in STAGING_TABLES[table].types.items()
        }
        tables[table].append({**defaults, **overrides})

    def add_monthly_balances(
        table: str, overdue_rate: float, **account_key: int
    ) -> None:
        start = rng.randrange(30)
        for months_ago in range(start, start + rng.randrange(16)):
            days_past_due = {
                name: rng.randrange(60) if rng.random() < overdue_rate else 0
                for name in ("sk_dpd", "sk_dpd_def")
                if table != "bureau_balance"
            }
            if rng.random() < 0.9:
                month = months_ago if rng.random() < 0.03 else -months_ago
                add_row(table, months_balance=month, **account_key, **days_past_due)

    def add_loan(customer_id: int, late_rate: float, max_delay: int) -> None:
        loan_id = 10_000 + len(tables["previous_application"])
        add_row("previous_application", sk_id_curr=customer_id, sk_id_prev=loan_id)
        balance_table = rng.choice(["pos_cash_balance", "credit_card_balance"])
        add_monthly_balances(balance_table, late_rate, sk_id_prev=loan_id)
        start_day = -rng.randrange(300, 2950)
        amount_due = round(rng.uniform(50, 900), 2)
        for number in range(1, rng.randrange(2, 16)):
            delay = (
                rng.randint(1, max_delay)
                if rng.random() < late_rate
                else -rng.randrange(9)
            )
            due_day = float(start_day + 30 * number)
            for paid_ratio in rng.choice(
                [[1]] * 25 + [[0.6, 0.4], [0.5], [1.2], [-1], [None]]
            ):
                add_row(
                    "installments_payments",
                    sk_id_curr=customer_id,
                    sk_id_prev=loan_id,
                    num_instalment_version=rng.choice([1.0] * 9 + [2.0]),
                    num_instalment_number=number,
                    days_instalment=due_day,
                    days_entry_payment=None if paid_ratio is None else due_day + delay,
                    amt_instalment=amount_due,
                    amt_payment=(
                        None
                        if paid_ratio is None
                        else round(amount_due * paid_ratio, 2)
                    ),
                )

    for customer_id in [*range(HOT_CUSTOMER_ID, customers), HUGE_ID]:
        applicant = {
            "sk_id_curr": customer_id,
            "days_birth": -rng.randrange(7500, 25_000),
            "days_employed": rng.choice(
                [365243, *(-rng.randrange(4000) for _ in range(4))]
            ),
        }
        if customer_id % 15 == 3:
            add_row("application_test", **applicant)
        elif customer_id % 15 != 4:
            add_row("application_train", **applicant, target=int(rng.random() < 0.3))
        late_rate = rng.choice([0, 0.05, 0.1, 0.2, 0.5, 0.7])
        max_delay = rng.choice([10, 30, 60, 90, 200])
        for _ in range(
            customers if customer_id == HOT_CUSTOMER_ID else rng.randrange(1, 4)
        ):
            add_loan(
                customer_id,
                late_rate or 0.1 * (customer_id == HOT_CUSTOMER_ID),
                max_delay,
            )
        for _ in range(rng.randrange(5)):
            bureau_id = 5_000_000_000 + len(tables["bureau"])
            days_overdue = rng.randrange(90) if rng.random() < late_rate else 0
            add_row(
                "bureau",
                sk_id_curr=customer_id,
                sk_id_bureau=bureau_id,
                credit_day_overdue=days_overdue,
            )
            if rng.random() < 0.6:
                add_monthly_balances(
                    "bureau_balance", late_rate, sk_id_bureau=bureau_id
                )

    for name, rows in tables.items():
        spec = STAGING_TABLES[name]
        non_key_columns = [
            item for item in spec.types.items() if item[0] not in spec.key
        ]
        for row in rng.sample(rows, len(rows) // 12 + 2):
            column, sql_type = rng.choice(non_key_columns)
            rows.append(
                rng.choice([dict(row), {**row, column: random_value(column, sql_type)}])
            )
        for row in rows:
            row.update({column: None for column in row if rng.random() < 0.02})
        rng.shuffle(rows)
    return tables
