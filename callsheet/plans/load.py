"""Load a landing folder of CSV files into staging tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location, StoragePath
from callsheet.functions.frames import project, create_small_df
from callsheet.plans.catalog import open_warehouse
from callsheet.schemas import STAGING_TABLES, TableSpec
from callsheet.session import run_concurrently
from callsheet.sources.csv_reader import (
    MULTIPART_MARKER,
    CsvTable,
    parse_header,
    profile_columns,
)
from callsheet.sources.warehouse import relation_name

logger = logging.getLogger(__name__)

# Name suffix of data dictionary tables, which describe the columns of other tables.
_DATA_DICTIONARY_SUFFIX = "_columns_description"


def get_load_order(file_names: Iterable[str]) -> list[tuple[str, str]]:
    """Return (file name, table name) pairs for the top-level CSV files, in load order.

    Staging tables come first, then data dictionaries, then all other tables. When two files map to
    the same table name, the later one overwrites the earlier.
    """
    tables = {
        name: relation_name(name.removesuffix(".csv"))
        for name in file_names
        if name.endswith(".csv") and "/" not in name
    }
    if invalid_names := [name for name, table in tables.items() if not table]:
        raise ValueError(
            f"A table name needs a letter or a digit. Rename {', '.join(invalid_names)}."
        )
    extra_tables = set(tables.values()) - STAGING_TABLES.keys()
    ordered = [
        *STAGING_TABLES,
        *sorted(
            extra_tables, key=lambda t: (not t.endswith(_DATA_DICTIONARY_SUFFIX), t)
        ),
    ]
    return [
        (name, table)
        for table in ordered
        for name in sorted(tables)
        if tables[name] == table
    ]


def load_folder(
    spark: SparkSession,
    folder: Location,
    warehouse: Location,
    *,
    declared_types: bool = False,
    text_columns: Iterable[str] = (),
) -> DataFrame:
    """Atomically overwrite one staging table per CSV file and return a per-file load report.

    Types are inferred from the whole file. With ``declared_types``, the known columns of the eight
    staging tables use their declared types instead, so nullable 64-bit IDs keep full precision.
    Columns in ``text_columns`` load as strings in every file, even if all values look numeric.
    """
    landing_dir = StoragePath(spark, folder)
    if not landing_dir.is_folder():
        raise FileNotFoundError(f"There is no folder at {landing_dir}.")
    string_types = dict.fromkeys(map(str.lower, text_columns), "string")
    load_order = get_load_order(
        path.name for path in landing_dir.children() if _is_file_or_multipart_csv(path)
    )
    last_file_by_table = {table: file_name for file_name, table in load_order}

    with open_warehouse(spark, warehouse).refresh() as refresh:

        def load_file(position: int) -> tuple[str, str, int, int, int]:
            file_name, table = load_order[position]
            spec = STAGING_TABLES.get(table) if declared_types else None
            type_overrides = {**(spec.known_types if spec else {}), **string_types}
            df = CsvTable.read(landing_dir / file_name).typed(type_overrides)
            if last_file_by_table[table] == file_name:
                df = refresh.write(table, df)
            return file_name, table, position + 1, df.count(), len(df.columns)

        report_rows = run_concurrently(spark, load_file, range(len(load_order)))
    schema = (
        "file_name string, table_name string, load_order bigint, row_count bigint,"
        " column_count bigint"
    )
    return create_small_df(spark, schema, report_rows)


def load_with_schema(
    spark: SparkSession, file: Location, spec: TableSpec, warehouse: Location
) -> DataFrame:
    """Overwrite a staging table with the declared columns of one file and return the stored table.

    Values that cannot be cast become null and are counted per row in ``bad_field_count``.
    """
    df = CsvTable.read(StoragePath(spark, file)).select(spec.types)
    with open_warehouse(spark, warehouse).refresh() as refresh:
        stored_df = refresh.write(spec.name, df)
    logger.info("Loaded %d rows into %s", stored_df.count(), spec.name)
    return stored_df


def profile_landing(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the inferred type and null count of each column that would be loaded.

    The landing data is passed as two tables: ``files`` has one row per file with its ``file_name``
    and ``header_line``, and ``records`` has each record's ``file_name`` and ``record_text``.
    """
    header_lines = dict(project(files, "file_name", "header_line").collect())
    last_file_by_table = {
        table: file_name for file_name, table in get_load_order(header_lines)
    }
    profiles = profile_columns(
        project(records, source="file_name", record="record_text"),
        {
            name: parse_header(name, header_lines[name])
            for name in last_file_by_table.values()
        },
    )
    report_rows = [
        (table, position, column.name, column.sql_type, column.null_count)
        for table, file_name in last_file_by_table.items()
        for position, column in enumerate(profiles[file_name], start=1)
    ]
    schema = (
        "table_name string, column_position bigint, column_name string, column_type string,"
        " null_count bigint"
    )
    return create_small_df(files.sparkSession, schema, report_rows)


def _is_file_or_multipart_csv(path: StoragePath) -> bool:
    """Return whether the path is a file, or a folder of part files with the multipart marker."""
    return not path.is_folder() or (path / MULTIPART_MARKER).exists()
