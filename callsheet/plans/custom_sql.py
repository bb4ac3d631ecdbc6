"""Add user-defined tables and views to the warehouse from SQL files.

Each file is a script of CREATE TABLE ... AS, CREATE VIEW ... AS and DROP statements, with queries
in Spark SQL over the published relations. CREATE INDEX is accepted as a no-op. A bare query takes
its name from the file: ``<relation>.sql`` becomes a table and ``<relation>.view.sql`` a view. A
numeric prefix, as in ``10_<relation>.sql``, only sets the execution order within a folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from callsheet.files import Location, StoragePath
from callsheet.plans.catalog import open_warehouse
from callsheet.sources.warehouse import (
    TABLE,
    VIEW,
    MissingRelationError,
    Refresh,
    relation_name,
)

_FILE_NAME_RE = re.compile(r"(?i)(?:\d+[_-])?(?P<relation>.+?)(?P<view>\.view)?\.sql")
_QUOTED_PATTERN = r"""'[^']*'|"[^"]*"|`[^`]*`"""
_COMMENT_RE = re.compile(rf"(?s)({_QUOTED_PATTERN})|--[^\n]*|/\*(?!\+).*?\*/")
_STATEMENT_RE = re.compile(rf"(?:{_QUOTED_PATTERN}|[^;])++")
_CREATE_RE = re.compile(r"(?is)create\s+(table|view)\s+(\w+)\s+as\b(.+)")
_DROP_RE = re.compile(r"drop\s+(table|view)\s+(if\s+exists\s+)?(\w+)")
_CREATE_INDEX_RE = re.compile(r"(?i)create\s+(?:unique\s+)?index\b")


def publish_sql(
    spark: SparkSession, warehouse: Location, paths: Iterable[Location]
) -> list[str]:
    """Run SQL files, or folders of them, in order and return the published relation names.

    Each file can read the results of earlier files and may replace any relation. Publishing is
    atomic: if any file fails, nothing is published.
    """
    published = []
    with open_warehouse(spark, warehouse).refresh() as refresh:
        for file in _list_sql_files(spark, paths):
            script = _COMMENT_RE.sub(lambda match: match[1] or " ", file.read_text())
            for statement in filter(
                None, map(str.strip, _STATEMENT_RE.findall(script))
            ):
                published.append(_execute_statement(refresh, statement, file.name))
        refresh.check_views()
    return [name for name in dict.fromkeys(published) if name in refresh]


def _execute_statement(refresh: Refresh, statement: str, file_name: str) -> str | None:
    """Execute one statement and return the name of the relation it created, if any."""
    if _CREATE_INDEX_RE.match(statement):
        return None
    if drop_match := _DROP_RE.fullmatch(statement.lower()):
        kind, if_exists, name = drop_match.groups()
        if name in refresh and refresh.entries[name].kind == kind:
            refresh.drop(name)
        elif name in refresh:
            raise ValueError(f"{file_name} drops {name}, which is no {kind}.")
        elif not if_exists:
            raise MissingRelationError(name)
        return None
    if create_match := _CREATE_RE.fullmatch(statement):
        kind = create_match[1].lower()
        name = create_match[2].lower()
        query = create_match[3]
        if name in refresh:
            raise ValueError(
                f"{file_name} creates {name}, which exists. Drop it first."
            )
    elif file_match := _FILE_NAME_RE.fullmatch(file_name):
        kind = VIEW if file_match["view"] else TABLE
        query = statement
        name = relation_name(file_match["relation"])
    else:
        raise ValueError(f"Not a SQL file: {file_name}")
    if kind == VIEW:
        refresh.define_view(name, query)
    else:
        refresh.write(name, refresh.sql(query))
    return name


def _list_sql_files(
    spark: SparkSession, paths: Iterable[Location]
) -> list[StoragePath]:
    files = []
    for path in (StoragePath(spark, path) for path in paths):
        if path.is_folder():
            files += [
                child
                for child in path.data_files()
                if _FILE_NAME_RE.fullmatch(child.name)
            ]
        else:
            files.append(path)
    return files
