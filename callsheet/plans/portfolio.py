"""Define how each warehouse table is derived from the staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location
from callsheet.operators import (
    applicants,
    bureau,
    contact_queue,
    features,
    installments,
    monthly,
    prior_loans,
    reports,
)
from callsheet.plans.catalog import open_relations
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.schemas import (
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    NEW_APPLICATIONS,
    PAYMENTS,
    PRIOR_LOANS,
    STAGING_TABLES,
)
from callsheet.session import run_concurrently
from callsheet.sources.staging import StagingTables

MART_INPUTS = tuple(name for name in STAGING_TABLES if name != NEW_APPLICATIONS.name)
# The per-customer marts that do not depend on payments, in the feature mart's column order.
HISTORY_MARTS = (
    "mart_bureau_history",
    "mart_previous_application_summary",
    "mart_monthly_behavior",
)


class Portfolio:
    """Dimensions, facts and marts derived from staging tables, exposed as properties by table name.

    The DataFrames are lazy, so Spark computes only what the selected columns need; only skew
    detection and ranking inputs are evaluated eagerly. A build calls ``pin`` for each table it
    has written, so downstream tables read the stored data instead of recomputing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.spark = spark
        self.staging = StagingTables(tables)
        self.policy = policy
        self._stored: set[str] = set()

    @classmethod
    def at(
        cls, spark: SparkSession, location: Location, policy: Policy = DEFAULT_POLICY
    ) -> Portfolio:
        """Create a portfolio from the staging tables in a warehouse or a Parquet folder."""
        return cls(spark, open_relations(spark, location), policy)

    def open(self, *names: str) -> StagingTables:
        """Open staging tables concurrently (default: all), raising if any is missing or invalid."""
        run_concurrently(self.spark, self.staging.__getitem__, names or STAGING_TABLES)
        return self.staging

    def pin(self, name: str, stored_df: DataFrame) -> None:
        """Use the materialized DataFrame for all subsequent reads of a table."""
        self._stored.add(name)
        setattr(self, name, stored_df)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return applicants.customer_profiles(self.staging[APPLICATIONS.name])

    @cached_property
    def dim_loan(self) -> DataFrame:
        return applicants.loan_terms(self.staging[APPLICATIONS.name])

    @cached_property
    def dim_risk_band(self) -> DataFrame:
        return reports.build_risk_band_lookup(self.spark)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return reports.build_channel_lookup(self.spark)

    @cached_property
    def dim_time(self) -> DataFrame:
        return monthly.build_month_dimension(self.fact_account_monthly_snapshot)

    @cached_property
    def fact_installment(self) -> DataFrame:
        return installments.payment_facts(self.staging[PAYMENTS.name], self.policy)

    @cached_property
    def fact_collection_event(self) -> DataFrame:
        return installments.collection_events(self.fact_installment)

    @cached_property
    def fact_previous_loan(self) -> DataFrame:
        return prior_loans.build_prior_loan_facts(self.staging[PRIOR_LOANS.name])

    @cached_property
    def fact_bureau_snapshot(self) -> DataFrame:
        return bureau.bureau_facts(
            self.staging[BUREAU.name], self.staging[BUREAU_BALANCE.name]
        )

    @cached_property
    def owned_statements(self) -> DataFrame:
        """Monthly statements from all three sources, keyed by customer."""
        tables = self.open(BUREAU.name, PRIOR_LOANS.name, *monthly.STATEMENT_TABLES)
        return monthly.owned_statements(tables, monthly.get_account_owners(tables))

    @cached_property
    def fact_account_monthly_snapshot(self) -> DataFrame:
        return monthly.build_monthly_snapshot(
            monthly.join_owners_and_repartition(self.owned_statements, self.staging)
        )

    @cached_property
    def mart_installment_behavior(self) -> DataFrame:
        if "fact_installment" in self._stored:
            return installments.repayment_behavior_from_facts(self.fact_installment)
        ledger = installments.build_payment_ledger(
            self.staging[PAYMENTS.name], self.policy
        )
        return installments.repayment_behavior(ledger)

    @cached_property
    def payer_behavior(self) -> DataFrame:
        """Repayment behavior for the accounts join, which does not need the null-customer row."""
        if "mart_installment_behavior" in self._stored:
            return self.mart_installment_behavior
        payments = self.staging[PAYMENTS.name]
        ledger = installments.build_payment_ledger(
            payments, self.policy, keep_anonymous=False
        )
        return installments.repayment_behavior(ledger)

    @cached_property
    def mart_bureau_history(self) -> DataFrame:
        return bureau.bureau_history(self.fact_bureau_snapshot)

    @cached_property
    def mart_previous_application_summary(self) -> DataFrame:
        return prior_loans.summarize_prior_loans(self.fact_previous_loan)

    @cached_property
    def mart_monthly_behavior(self) -> DataFrame:
        return monthly.build_monthly_behavior(
            self.fact_account_monthly_snapshot, self.policy
        )

    @cached_property
    def mart_recovery_labels(self) -> DataFrame:
        return features.recovery_labels(self.mart_installment_behavior, self.policy)

    @cached_property
    def accounts(self) -> DataFrame:
        """All applicant profiles joined with their loans."""
        return self._with_loans(self._applicants)

    @cached_property
    def late_accounts(self) -> DataFrame:
        """The accounts in the feature mart, derived from applications and payments only."""
        self.open(APPLICATIONS.name, PAYMENTS.name)
        return self._late_accounts()

    @cached_property
    def mart_model_features(self) -> DataFrame:
        return self._features(*HISTORY_MARTS)

    @cached_property
    def recent_stress(self) -> DataFrame:
        """The stress rates from the monthly behavior mart, without its totals."""
        return monthly.recent_stress(self.staging, self.policy)

    @cached_property
    def rule_features(self) -> DataFrame:
        """The feature mart without the monthly totals, which are expensive and unused by rules."""
        if "mart_model_features" in self._stored:
            return self.mart_model_features
        return self._features(*HISTORY_MARTS[:-1], "recent_stress")

    @cached_property
    def mart_delinquency_aging(self) -> DataFrame:
        return features.delinquency_aging(self.rule_features, self.policy)

    @cached_property
    def mart_recovery_score(self) -> DataFrame:
        return features.rule_scores(self.rule_features, self.policy)

    @cached_property
    def valued_accounts(self) -> DataFrame:
        """The unranked contact queue rows, which are sufficient for summary aggregations."""
        return contact_queue.valued_accounts(self.rule_features, self.policy)

    @cached_property
    def mart_contact_priority(self) -> DataFrame:
        return contact_queue.build_rule_queue(self.valued_accounts)

    @cached_property
    def _applicants(self) -> DataFrame:
        if self.policy.one_account_per_application:
            return applicants.application_accounts(self.staging[APPLICATIONS.name])
        return self.dim_customer

    @cached_property
    def _pairing_lanes(self) -> DataFrame | None:
        if self.policy.one_account_per_application:
            return None
        return applicants.compute_salt_counts(self.dim_loan)

    def _with_loans(self, df: DataFrame) -> DataFrame:
        if self.policy.one_account_per_application:
            return df
        return applicants.salted_join_loans(df, self.dim_loan, self._pairing_lanes)

    def _late_accounts(self, *history_marts: str) -> DataFrame:
        """Build the late accounts, joining loans last because only that join can fan out rows."""
        names = ("_pairing_lanes", "_applicants", "payer_behavior", *history_marts)
        _, *input_dfs = run_concurrently(self.spark, partial(getattr, self), names)
        return self._with_loans(features.select_accounts_in_scope(*input_dfs))

    def _features(self, *history_marts: str) -> DataFrame:
        self.open(*MART_INPUTS)
        return features.with_rules(self._late_accounts(*history_marts), self.policy)
