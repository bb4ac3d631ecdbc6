"""Customer and loan dimensions, built from loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.functions.expressions import case_when, flag, literal, safe_divide
from callsheet.functions.frames import extend, lookup_join, project, summarize
from callsheet.policy import (
    AGE_BANDS,
    DAYS_PER_YEAR,
    EMPLOYMENT_BANDS,
    INCOME_BANDS,
    DAYS_EMPLOYED_SENTINEL,
)
from callsheet.schemas import CUSTOMER_ID
from callsheet.scratch import materialize
from callsheet.session import shuffle_width

PAIRS_PER_TASK = 250_000


def _days_to_years(days: str) -> str:
    return f"abs(double({days})) / {literal(DAYS_PER_YEAR)}"


_AGE = _days_to_years("days_birth")
_TENURE = _days_to_years("days_employed")
_JOBLESS = f"days_employed = {DAYS_EMPLOYED_SENTINEL}"

# Years are rounded for display only. Bands use unrounded values so customers don't move up early.
_CUSTOMER_ATTRIBUTES = {
    "customer_age_years": f"round({_AGE}, 1)",
    "customer_age_band": AGE_BANDS.label(_AGE),
    "customer_income_total": "amt_income_total",
    "customer_income_band": INCOME_BANDS.label("amt_income_total"),
    "customer_employment_years": f"if({_JOBLESS}, null, round({_TENURE}, 1))",
    "customer_employment_band": EMPLOYMENT_BANDS.label(_TENURE, (_JOBLESS, "missing")),
    "customer_gender_band": case_when(
        ("code_gender = 'M'", "male"),
        ("code_gender = 'F'", "female"),
        otherwise="unknown",
    ),
    "customer_children_count": "cnt_children",
    "customer_family_members_count": "cnt_fam_members",
    "customer_education_type": "name_education_type",
    "customer_family_status": "name_family_status",
    "customer_housing_type": "name_housing_type",
    "customer_own_car_flag": flag("flag_own_car = 'Y'"),
    "customer_own_realty_flag": flag("flag_own_realty = 'Y'"),
    "customer_region_rating_client": "region_rating_client",
    "customer_income_type": "name_income_type",
}

_LOAN_ATTRIBUTES = {
    "loan_contract_type": "name_contract_type",
    "loan_amount": "amt_credit",
    "loan_annuity_amount": "amt_annuity",
    "loan_goods_price": "amt_goods_price",
    "loan_credit_to_income_ratio": safe_divide("amt_credit", "amt_income_total"),
    "loan_annuity_to_income_ratio": safe_divide("amt_annuity", "amt_income_total"),
    "loan_goods_to_credit_ratio": safe_divide("amt_goods_price", "amt_credit"),
    "loan_name_type_suite": "name_type_suite",
    "loan_income_type": "name_income_type",
    "loan_education_type": "name_education_type",
    "loan_family_status": "name_family_status",
    "loan_housing_type": "name_housing_type",
    "loan_organization_type": "organization_type",
    "loan_weekday_appr_process_start": "weekday_appr_process_start",
    "loan_hour_appr_process_start": "hour_appr_process_start",
    "loan_occupation_type": "occupation_type",
    "loan_children_count": "cnt_children",
    "loan_family_members_count": "cnt_fam_members",
    "loan_region_rating_client": "region_rating_client",
}


def customer_profiles(applications: DataFrame) -> DataFrame:
    """Return age, income, employment and household attributes, one row per application."""
    return project(applications, CUSTOMER_ID, **_CUSTOMER_ATTRIBUTES)


def loan_terms(applications: DataFrame) -> DataFrame:
    """Return the current loan's terms and affordability ratios, one row per application."""
    return project(applications, CUSTOMER_ID, **_LOAN_ATTRIBUTES)


def application_accounts(applications: DataFrame) -> DataFrame:
    """Return customer and loan attributes per application. Needs no join, so supports streaming."""
    return project(
        applications, CUSTOMER_ID, **_CUSTOMER_ATTRIBUTES, **_LOAN_ATTRIBUTES
    )


def compute_salt_counts(loans: DataFrame) -> DataFrame | None:
    """Return the skewed customer IDs, with the number of salt buckets for each as ``_lanes``.

    An ID is skewed if its join output needs more than one task. Returns None if there are no
    skewed IDs, which is the usual case.
    """
    non_null_df = loans.filter(f"{CUSTOMER_ID} is not null")
    salt_count = f"least(count(*), ceil(pow(count(*), 2) / {PAIRS_PER_TASK}))"
    skewed_keys_df = summarize(non_null_df, CUSTOMER_ID, _lanes=salt_count).filter(
        "_lanes > 1"
    )
    return None if skewed_keys_df.isEmpty() else skewed_keys_df


def salted_join_loans(
    customers: DataFrame, loans: DataFrame, salt_counts: DataFrame | None
) -> DataFrame:
    """Join customers to loans on customer ID, so an ID with k applications yields k * k accounts.

    For IDs in ``salt_counts``, customer rows are spread across salt buckets and loan rows are
    replicated to every bucket. Customer columns that are not profile attributes come last.
    """
    columns = dict.fromkeys(
        [CUSTOMER_ID, *_CUSTOMER_ATTRIBUTES, *loans.columns, *customers.columns]
    )
    if salt_counts is None:
        return project(customers.join(loans, CUSTOMER_ID), *columns)

    salt_count = "coalesce(_lanes, 1)"
    indexed_df = materialize(extend(customers, _row_id="monotonically_increasing_id()"))
    salted_df = extend(
        lookup_join(indexed_df, salt_counts, CUSTOMER_ID),
        _lane=f"pmod(xxhash64(_row_id), {salt_count})",
    )
    replicated_df = extend(
        lookup_join(loans, salt_counts, CUSTOMER_ID),
        _lane=f"explode(sequence(0, {salt_count} - 1))",
    )
    # The inputs are much smaller than the output, so fix the partition count to stop AQE coalescing.
    partitioned_df = salted_df.repartition(
        shuffle_width(customers.sparkSession), CUSTOMER_ID, "_lane"
    )
    return project(partitioned_df.join(replicated_df, [CUSTOMER_ID, "_lane"]), *columns)
