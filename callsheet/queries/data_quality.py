"""Data quality queries for the staging tables: checks, failure details and quarantine counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators import quality
from callsheet.plans.catalog import open_relations
from callsheet.plans.clean import clean_staging
from callsheet.plans.load import profile_landing
from callsheet.plans.portfolio import MART_INPUTS, Portfolio
from callsheet.scratch import new_scratch_path

# One row per staging record: its table name, its key and the full record serialized as text.
KEYED_ROWS_SQL = """
select 'application_train' as table_name, [sk_id_curr] as key, t::varchar as content
from application_train as t
union all select 'application_test', [sk_id_curr], t::varchar from application_test as t
union all select 'previous_application', [sk_id_prev], t::varchar from previous_application as t
union all select 'bureau', [sk_id_bureau], t::varchar from bureau as t
union all select 'bureau_balance', [sk_id_bureau, months_balance], t::varchar
          from bureau_balance as t
union all select 'pos_cash_balance', [sk_id_prev, months_balance], t::varchar
          from pos_cash_balance as t
union all select 'credit_card_balance', [sk_id_prev, months_balance], t::varchar
          from credit_card_balance as t
union all select 'installments_payments', [sk_id_curr, sk_id_prev, num_instalment_number],
          t::varchar from installments_payments as t
"""

KEY_NAMES_SQL = """
select * from (
    values ('application_train', 'SK_ID_CURR'), ('application_test', 'SK_ID_CURR'),
           ('previous_application', 'SK_ID_PREV'), ('bureau', 'SK_ID_BUREAU'),
           ('bureau_balance', 'SK_ID_BUREAU+MONTHS_BALANCE'),
           ('pos_cash_balance', 'SK_ID_PREV+MONTHS_BALANCE'),
           ('credit_card_balance', 'SK_ID_PREV+MONTHS_BALANCE'),
           ('installments_payments', 'SK_ID_CURR+SK_ID_PREV+NUM_INSTALMENT_NUMBER')
) as names(table_name, key_name)
"""

DQ_TABLE_ROW_COUNTS_SQL = f"""
select table_name, count(key) as row_count
from ({KEY_NAMES_SQL}) left join ({KEYED_ROWS_SQL}) using (table_name)
group by all
"""


def dq_table_row_counts(spark: SparkSession, staging: str) -> DataFrame:
    """Count the rows in each staging table."""
    return quality.row_counts(Portfolio.at(spark, staging).open())


DUPLICATE_KEY_GROUPS_SQL = f"""
select table_name, key[1] as key_1, key[2] as key_2, key[3] as key_3, count(*) as row_count,
       count(distinct content) as distinct_row_count,
       if(distinct_row_count = 1, 'exact_repeat', 'conflict') as kind
from ({KEYED_ROWS_SQL})
group by table_name, key
having row_count > 1
"""


def duplicate_key_groups(spark: SparkSession, staging: str) -> DataFrame:
    """Return the duplicate keys, each classified as exact duplicates or conflicting rows."""
    return quality.find_duplicate_keys(Portfolio.at(spark, staging).open())


DQ_DUPLICATE_KEYS_SQL = f"""
select table_name, key_name, count(kind) as duplicate_groups
from ({KEY_NAMES_SQL}) left join ({DUPLICATE_KEY_GROUPS_SQL}) using (table_name)
group by all
"""


def dq_duplicate_keys(spark: SparkSession, staging: str) -> DataFrame:
    """Count the duplicated values of each staging table's expected unique key."""
    return quality.count_duplicate_keys(Portfolio.at(spark, staging).open())


DQ_NULL_KEY_ROWS_SQL = f"""
select table_name, split_part(key_name, '+', place) as key_name,
       (sum((key[place] is null)::int) filter (key is not null))::bigint as null_rows
from (
    select *, unnest(if(table_name = 'installments_payments', [1, 2], [1])) as place
    from ({KEY_NAMES_SQL})
)
left join ({KEYED_ROWS_SQL}) using (table_name)
group by all
"""


def dq_null_key_rows(spark: SparkSession, staging: str) -> DataFrame:
    """Count the rows with a null ID in each staging table."""
    return quality.count_null_keys(Portfolio.at(spark, staging).open())


# One row per child record and foreign key, flagged as an orphan if the parent is missing.
LINKED_ROWS_SQL = """
select table_name, upper(link) as key_name, key_value,
       case link
           when 'sk_id_curr' then key_value in (select sk_id_curr from application_train)
           when 'sk_id_prev' then key_value in (select sk_id_prev from previous_application)
           else key_value in (select sk_id_bureau from bureau)
       end is not true as is_orphan
from (
    select 'installments_payments' as table_name, 'sk_id_curr' as link, sk_id_curr as key_value
    from installments_payments
    union all select 'installments_payments', 'sk_id_prev', sk_id_prev from installments_payments
    union all select 'previous_application', 'sk_id_curr', sk_id_curr from previous_application
    union all select 'bureau', 'sk_id_curr', sk_id_curr from bureau
    union all select 'bureau_balance', 'sk_id_bureau', sk_id_bureau from bureau_balance
    union all select 'pos_cash_balance', 'sk_id_prev', sk_id_prev from pos_cash_balance
    union all select 'credit_card_balance', 'sk_id_prev', sk_id_prev from credit_card_balance
)
"""

DQ_ORPHAN_KEYS_SQL = f"""
select table_name, key_name, sum(is_orphan::int)::bigint as orphan_rows
from (
    values ('installments_payments', 'SK_ID_CURR'), ('installments_payments', 'SK_ID_PREV'),
           ('previous_application', 'SK_ID_CURR'), ('bureau', 'SK_ID_CURR'),
           ('bureau_balance', 'SK_ID_BUREAU'), ('pos_cash_balance', 'SK_ID_PREV'),
           ('credit_card_balance', 'SK_ID_PREV')
) as links(table_name, key_name)
left join ({LINKED_ROWS_SQL}) using (table_name, key_name)
group by all
"""


def dq_orphan_keys(spark: SparkSession, staging: str) -> DataFrame:
    """Count the orphan rows for each foreign key."""
    return quality.count_orphan_rows(Portfolio.at(spark, staging).open(*MART_INPUTS))


ORPHAN_ROWS_SQL = f"""
select *,
       case when key_value is null then 'null_key'
            when key_name = 'SK_ID_CURR' and key_value in (select sk_id_curr from application_test)
            then 'test_applicant'
            else 'unknown_parent' end as cause
from (
    select table_name, key_name, key_value, count(*) as row_count
    from ({LINKED_ROWS_SQL})
    where is_orphan
    group by all
)
"""


def orphan_rows(spark: SparkSession, staging: str) -> DataFrame:
    """Return the foreign key values that fail a referential integrity check, with the cause."""
    return quality.find_orphan_keys(Portfolio.at(spark, staging).open())


VW_DATA_QUALITY_SUMMARY_SQL = f"""
select check_group, table_name, key_name, failed_rows,
       if((failed_rows > 0) = (check_group = 'row_counts'), 'pass', 'fail') as status,
       if(status = 'pass', on_pass, on_fail) as details
from (
    select 'row_counts', table_name, null::varchar, row_count, 'table loaded', 'table is empty'
    from ({DQ_TABLE_ROW_COUNTS_SQL})
    union all select 'duplicate_keys', *, 'keys are unique', 'duplicate key groups found'
    from ({DQ_DUPLICATE_KEYS_SQL})
    union all select 'null_key_rows', *, 'no null keys detected', 'null key rows found'
    from ({DQ_NULL_KEY_ROWS_SQL})
    union all select 'orphan_keys', *, 'all foreign keys resolved', 'orphan keys detected'
    from ({DQ_ORPHAN_KEYS_SQL})
) as checks(check_group, table_name, key_name, failed_rows, on_pass, on_fail)
"""


def vw_data_quality_summary(spark: SparkSession, staging: str) -> DataFrame:
    """Return all 32 staging checks, each with a pass or fail status and a message."""
    return quality.build_quality_report(Portfolio.at(spark, staging).open())


QUALITY_GATE_SQL = f"""
select * from ({VW_DATA_QUALITY_SUMMARY_SQL}) where status != 'pass'
"""


def quality_gate(spark: SparkSession, staging: str) -> DataFrame:
    """Return the failed staging checks. The ``gate`` command aborts a run if there are any."""
    return quality.filter_failed_checks(vw_data_quality_summary(spark, staging))


def staging_quarantine(spark: SparkSession, staging: str) -> DataFrame:
    """Count each table's valid rows and those quarantined for a null, orphan or duplicate key."""
    return clean_staging(spark, staging, new_scratch_path(spark, "clean"))


def staging_type_inference(spark: SparkSession, staging: str) -> DataFrame:
    """Profile the inferred type and missing values of each CSV column in the landing tables."""
    landing_tables = open_relations(spark, staging)
    return profile_landing(
        landing_tables["landing_files"], landing_tables["landing_records"]
    )
