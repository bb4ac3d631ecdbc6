"""Schemas, keys and foreign keys of the eight staging tables, covering the columns jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

CUSTOMER_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
BUREAU_ACCOUNT_ID = "sk_id_bureau"
INSTALLMENT_NUMBER = "num_instalment_number"
MONTH = "months_balance"


@dataclass(frozen=True)
class TableSpec:
    """Expected schema and constraints of a staging table.

    Constraints are not enforced; the data quality checks only report violations.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    # ID columns validated by the null-key check.
    required_ids: tuple[str, ...]
    # Maps each foreign key column to its parent table, whose key column has the same name.
    parents: Mapping[str, str] = field(default_factory=dict)
    # Whether distinct rows may share a key, e.g. partial payments of one installment.
    splits_key: bool = False
    # Columns that a build does not require, mapped to the SQL type they have when present.
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each declared column, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def known_types(self) -> dict[str, str]:
        """The SQL types of both declared and optional columns."""
        return {**self.types, **self.optional}


_APPLICATION_SCHEMA = """
    sk_id_curr bigint, days_birth bigint, days_employed bigint, amt_income_total double,
    amt_credit double, amt_annuity double, amt_goods_price double, code_gender string,
    cnt_children bigint, cnt_fam_members double, flag_own_car string, flag_own_realty string,
    region_rating_client bigint, hour_appr_process_start bigint, weekday_appr_process_start string,
    name_contract_type string, organization_type string, name_education_type string,
    name_family_status string, name_housing_type string, name_income_type string,
    name_type_suite string, occupation_type string
"""

APPLICATIONS = TableSpec(
    "application_train",
    _APPLICATION_SCHEMA,
    key=(CUSTOMER_ID,),
    required_ids=(CUSTOMER_ID,),
    optional={"target": "bigint"},
)
NEW_APPLICATIONS = TableSpec(
    "application_test",
    _APPLICATION_SCHEMA,
    key=(CUSTOMER_ID,),
    required_ids=(CUSTOMER_ID,),
)
PRIOR_LOANS = TableSpec(
    "previous_application",
    """
    sk_id_curr bigint, sk_id_prev bigint, name_contract_type string, name_contract_status string,
    name_cash_loan_purpose string, name_payment_type string, name_client_type string,
    name_portfolio string, name_product_type string, name_goods_category string,
    name_yield_group string, product_combination string, amt_application double, amt_credit double,
    amt_down_payment double, amt_annuity double, cnt_payment double, days_decision bigint,
    days_first_drawing double, days_first_due double, days_last_due_1st_version double,
    days_last_due double, days_termination double
    """,
    key=(LOAN_ID,),
    required_ids=(LOAN_ID,),
    parents={CUSTOMER_ID: APPLICATIONS.name},
)
BUREAU = TableSpec(
    "bureau",
    """
    sk_id_curr bigint, sk_id_bureau bigint, credit_active string, credit_currency string,
    credit_type string, days_credit bigint, credit_day_overdue bigint, days_credit_enddate double,
    days_enddate_fact double, days_credit_update bigint, amt_credit_max_overdue double,
    cnt_credit_prolong bigint, amt_credit_sum double, amt_credit_sum_debt double,
    amt_credit_sum_limit double, amt_credit_sum_overdue double, amt_annuity double
    """,
    key=(BUREAU_ACCOUNT_ID,),
    required_ids=(BUREAU_ACCOUNT_ID,),
    parents={CUSTOMER_ID: APPLICATIONS.name},
)
PAYMENTS = TableSpec(
    "installments_payments",
    """
    sk_id_curr bigint, sk_id_prev bigint, num_instalment_version double,
    num_instalment_number bigint, days_instalment double, days_entry_payment double,
    amt_instalment double, amt_payment double
    """,
    key=(CUSTOMER_ID, LOAN_ID, INSTALLMENT_NUMBER),
    required_ids=(CUSTOMER_ID, LOAN_ID),
    parents={CUSTOMER_ID: APPLICATIONS.name, LOAN_ID: PRIOR_LOANS.name},
    splits_key=True,
)
BUREAU_BALANCE = TableSpec(
    "bureau_balance",
    "sk_id_bureau bigint, months_balance bigint, status string",
    key=(BUREAU_ACCOUNT_ID, MONTH),
    required_ids=(BUREAU_ACCOUNT_ID,),
    parents={BUREAU_ACCOUNT_ID: BUREAU.name},
)
POS_CASH_BALANCE = TableSpec(
    "pos_cash_balance",
    """
    sk_id_prev bigint, months_balance bigint, cnt_instalment_future double, sk_dpd bigint,
    sk_dpd_def bigint
    """,
    key=(LOAN_ID, MONTH),
    required_ids=(LOAN_ID,),
    parents={LOAN_ID: PRIOR_LOANS.name},
)
CREDIT_CARD_BALANCE = TableSpec(
    "credit_card_balance",
    """
    sk_id_prev bigint, months_balance bigint, amt_balance double, amt_payment_total_current double,
    cnt_instalment_mature_cum double, sk_dpd bigint, sk_dpd_def bigint
    """,
    key=(LOAN_ID, MONTH),
    required_ids=(LOAN_ID,),
    parents={LOAN_ID: PRIOR_LOANS.name},
)

# Listed in load order.
STAGING_TABLES = {
    spec.name: spec
    for spec in (
        APPLICATIONS,
        NEW_APPLICATIONS,
        BUREAU,
        BUREAU_BALANCE,
        PRIOR_LOANS,
        POS_CASH_BALANCE,
        PAYMENTS,
        CREDIT_CARD_BALANCE,
    )
}
