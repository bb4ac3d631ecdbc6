"""A file-based warehouse of named Parquet tables and views, published atomically.

    <warehouse>/tables/<name>/<version>/   immutable Parquet data
    <warehouse>/releases/<number>.json     manifest of each relation's current version

A refresh writes new versions alongside the old ones and commits by adding a single release
manifest. Readers use the highest-numbered release, so they always see a consistent snapshot, and
an interrupted refresh needs no cleanup before the next one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from callsheet.files import Location, StoragePath
from callsheet.functions.expressions import quoted
from callsheet.functions.frames import (
    create_empty_df,
    extend,
    project,
    union_all,
    summarize,
)

TABLE = "table"
VIEW = "view"

# Compact a table's delta segments after this many upserts to limit read amplification.
MAX_SEGMENTS = 16

ViewFunction = Callable[[Mapping[str, DataFrame]], DataFrame]
RowFilter = Callable[[DataFrame], DataFrame]


class MissingRelationError(KeyError):
    """Raised when a requested table or view has not been published."""

    def __str__(self) -> str:
        return f"There is no table or view named {self.args[0]}."


class ConflictingRefreshError(RuntimeError):
    """Raised when a concurrent job has published a relation that this refresh also changed."""


def relation_name(text: str) -> str:
    """A file name or other text as a relation name: lower-case words joined by underscores."""
    return "_".join(re.findall("[a-z0-9]+", text.lower()))


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one relation in a release manifest."""

    kind: str
    # A table's Parquet locations, oldest first. Later segments replace rows with the same key.
    segments: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    # A table's schema as JSON, so readers can skip schema inference.
    schema: str | None = None
    # A view's SQL query. None for built-in views, which are defined by functions.
    sql: str | None = None


class Release(Mapping[str, DataFrame]):
    """A consistent snapshot of a warehouse, mapping relation names to DataFrames."""

    def __init__(
        self,
        warehouse: Warehouse,
        number: int = 0,
        entries: Mapping[str, ManifestEntry] | None = None,
        marks: Mapping[str, object] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.number = number
        self.entries = dict(entries or {})
        # Job progress committed together with the tables, such as the last applied batch ID.
        self.marks = dict(marks or {})

    def __contains__(self, name: object) -> bool:
        return name in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, within=frozenset())

    def rows_of(self, name: str, key_filter: RowFilter) -> DataFrame:
        """Read a table, filtering segments before merging. The filter must use only key columns."""
        return self._read(name, frozenset(), key_filter)

    def versions_of(self, name: str) -> DataFrame:
        """Return all stored rows of a table, including superseded ones, without a shuffle."""
        return union_all(self._segments(name))

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT over the relations without registering them in the session catalog."""
        return self._query(query, within=frozenset())

    def register(self) -> None:
        """Register every relation as a temporary view for ``spark.sql`` and notebooks."""
        for name, df in self.items():
            df.createOrReplaceTempView(quoted(name))

    def locations(self, name: str) -> list[StoragePath]:
        """Return the paths of a table's Parquet segments."""
        if name not in self.entries:
            raise MissingRelationError(name)
        root = self.warehouse.root
        return [
            StoragePath(root.spark, segment) if ":" in segment else root / segment
            for segment in self.entries[name].segments
        ]

    def _read(
        self, name: str, within: frozenset[str], key_filter: RowFilter | None = None
    ) -> DataFrame:
        locations = self.locations(name)
        entry = self.entries[name]
        if entry.sql:
            return self._query(entry.sql, within | {name})
        if entry.kind == VIEW:
            return self.warehouse.views[name](self)
        segments = self._segments(name)
        if key_filter and locations:
            segments = list(map(key_filter, segments))
        return _get_latest_rows(segments, entry.key)

    def _segments(self, name: str) -> list[DataFrame]:
        locations = self.locations(name)
        entry = self.entries[name]
        reader = self.warehouse.spark.read
        if entry.schema:
            schema = StructType.fromJson(json.loads(entry.schema))
            if not locations:
                return [create_empty_df(self.warehouse.spark, schema)]
            reader = reader.schema(schema)
        return [reader.parquet(path.pattern) for path in locations]

    def _query(self, query: str, within: frozenset[str]) -> DataFrame:
        referenced = sorted(
            set(re.findall(r"\w+", query.lower())) & self.entries.keys() - within
        )
        if not referenced:
            return self.warehouse.spark.sql(query)
        ctes = ", ".join(
            f"{quoted(name)} as (table {{r_{name}}})" for name in referenced
        )
        body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        return self.warehouse.spark.sql(
            f"with {ctes} select * from (\n{body}\n)",
            **{f"r_{name}": self._read(name, within) for name in referenced},
        )


class Refresh(Release):
    """A transaction that builds the next release. Only it can read its uncommitted writes."""

    def __init__(self, base: Release, refresh_id: str) -> None:
        super().__init__(base.warehouse, base.number + 1, base.entries, base.marks)
        self._identity = refresh_id

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it read back from storage."""
        self.entries[name] = ManifestEntry(
            TABLE, [self._store(name, df)], schema=df.schema.json()
        )
        return self[name]

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.entries.setdefault(
            _validate_name(name), ManifestEntry(TABLE, schema=schema.json())
        )

    def write_divided(
        self, df: DataFrame, destination: str, schemas: Mapping[str, StructType]
    ) -> None:
        """Overwrite several tables in one pass, routing rows by the ``destination`` expression.

        ``schemas`` defines which columns of ``df`` each table exposes.
        """
        version = self._unused_version(next(iter(schemas)))
        routed_df = extend(df, destination=destination)
        routed_df.write.partitionBy("destination").parquet(
            str(self.warehouse.root / version)
        )
        for name, schema in schemas.items():
            segment = f"{version}/destination={_validate_name(name)}"
            (self.warehouse.root / segment).make_folder()
            self.entries[name] = ManifestEntry(TABLE, [segment], schema=schema.json())

    def upsert(self, name: str, changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``changes_df``, replacing all rows with a matching key. Return the stored changes.

        Only the changes are written, so the cost scales with their size rather than the table's.
        Files are sorted by key to enable data skipping when only a few keys are read.
        """
        previous_segments = self.entries[name].segments if name in self else []
        stored_df = self.write(name, changes_df.sortWithinPartitions(*map(quoted, key)))
        entry = self.entries[name]
        self.entries[name] = replace(
            entry, segments=previous_segments + entry.segments, key=list(key)
        )
        if len(previous_segments) >= MAX_SEGMENTS:
            self._compact(name)
        return stored_df

    def drop(self, name: str) -> None:
        """Remove a relation from the next release without deleting its files."""
        del self.entries[name]

    def recover(self, name: str) -> bool:
        """Reuse a table completed by an interrupted refresh with the same ID. True if found."""
        for version in self._versions(name):
            version_dir = self.warehouse.root / version
            if not version_dir.exists():
                break
            if (version_dir / "_SUCCESS").exists():
                schema = self.warehouse.spark.read.parquet(version_dir.pattern).schema
                self.entries[name] = ManifestEntry(
                    TABLE, [version], schema=schema.json()
                )
                return True
        return False

    def link(
        self, name: str, location: StoragePath, schema: StructType | None = None
    ) -> None:
        """Register existing Parquet files as an external table without copying them."""
        self.entries[_validate_name(name)] = ManifestEntry(
            TABLE, [str(location.absolute())], schema=schema.json() if schema else None
        )

    def adopt(self, name: str, source: Release) -> None:
        """Register a table from another warehouse under the same name without copying it."""
        root_prefix = f"{self.warehouse.root}/"
        segments = [
            str(location).removeprefix(root_prefix)
            for location in source.locations(name)
        ]
        self.entries[name] = replace(source.entries[name], segments=segments)

    def define_view(self, name: str, sql: str | None = None) -> None:
        """Define a view from ``sql``, or use the built-in view of that name if it is omitted."""
        self.entries[_validate_name(name)] = ManifestEntry(VIEW, sql=sql)

    def keep_setting(self, name: str, value: str) -> None:
        """Pin a setting that persisted state depends on, raising if its value later changes."""
        if self.marks.setdefault(name, value) != value:
            raise ValueError(f"The {name} cannot change from {self.marks[name]}.")

    def check_views(self) -> None:
        """Raise if any view no longer resolves against its source relations."""
        for name, entry in self.entries.items():
            if entry.kind == VIEW:
                self._read(name, within=frozenset())

    def _compact(self, name: str) -> None:
        """Merge delta segments, rewriting the table only once they reach half the base's rows."""
        entry = self.entries[name]
        base_segment, *delta_segments = entry.segments
        base_count = self.warehouse.spark.read.parquet(
            self.locations(name)[0].pattern
        ).count()
        self.entries[name] = replace(entry, segments=delta_segments)
        merged_df = self.write(name, self[name])
        self.entries[name] = replace(
            entry, segments=[base_segment, *self.entries[name].segments]
        )
        if 2 * merged_df.count() >= base_count:
            self.write(name, self[name].sort(*map(quoted, entry.key)))

    def _store(self, name: str, df: DataFrame) -> str:
        version = self._unused_version(name)
        df.write.parquet(str(self.warehouse.root / version))
        return version

    def _versions(self, name: str) -> Iterator[str]:
        prefix = f"tables/{_validate_name(name)}/{self.number:08}-{self._identity}"
        return (f"{prefix}-{attempt}" for attempt in count())

    def _unused_version(self, name: str) -> str:
        root = self.warehouse.root
        return next(
            version for version in self._versions(name) if not (root / version).exists()
        )


class Warehouse:
    """A directory of published relations. ``views`` defines the built-in views."""

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        views: Mapping[str, ViewFunction] | None = None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, location).absolute()
        self.views = views or {}
        self._last_seen: int | None = None

    def current(self) -> Release:
        """Return the latest release, which is empty before the first refresh."""
        if self._last_seen is None:
            files = (self.root / "releases").children()
            numbers = (
                file.name.removesuffix(".json") for file in files if not file.is_hidden
            )
            self._last_seen = max(map(int, numbers), default=0)
        number = self._last_seen
        while self._release_file(number + 1).exists():
            number += 1
        self._last_seen = number
        if not number:
            return Release(self)
        manifest = json.loads(self._release_file(number).read_text())
        entries = {
            name: ManifestEntry(**entry)
            for name, entry in manifest["relations"].items()
        }
        return Release(self, number, entries, manifest["marks"])

    @contextmanager
    def refresh(self, refresh_id: str | None = None) -> Iterator[Refresh]:
        """Commit all writes in the block atomically on exit, or none if the block raises.

        Refreshes with the same ``refresh_id`` must compute the same tables, so that a retry can
        recover the output of an earlier attempt.
        """
        base = self.current()
        pending = Refresh(base, refresh_id or uuid4().hex[:16])
        yield pending
        entry_diff = _diff_mappings(base.entries, pending.entries)
        mark_diff = _diff_mappings(base.marks, pending.marks)
        if entry_diff or mark_diff:
            self._publish(base, entry_diff, mark_diff)

    def unused_versions(self) -> list[StoragePath]:
        """List table versions the current release does not reference, for a retention job.

        Nothing is deleted here, since a slow reader or a running refresh may still use them.
        """
        in_use = {
            tuple(segment.split("/")[1:3])
            for entry in self.current().entries.values()
            for segment in entry.segments
        }
        return [
            version
            for table in (self.root / "tables").children()
            for version in table.children()
            if (table.name, version.name) not in in_use
        ]

    def _release_file(self, number: int) -> StoragePath:
        return self.root / "releases" / f"{number:08}.json"

    def _publish(
        self,
        base: Release,
        entry_diff: dict[str, ManifestEntry | None],
        mark_diff: dict,
    ) -> None:
        """Commit the changes on top of the latest release, using optimistic concurrency control."""
        while True:
            latest = self.current()
            if conflicts := sorted(
                entry_diff.keys() & _diff_mappings(base.entries, latest.entries).keys()
            ):
                raise ConflictingRefreshError(
                    f"Changed by another job: {', '.join(conflicts)}."
                )
            entries = latest.entries | entry_diff
            relations = {
                name: asdict(entry) for name, entry in entries.items() if entry
            }
            manifest = {"relations": relations, "marks": latest.marks | mark_diff}
            try:
                self._release_file(latest.number + 1).write_text(
                    json.dumps(manifest, indent=1)
                )
            except FileExistsError:
                continue
            return


def _diff_mappings(before: dict, after: dict) -> dict:
    """Return the new value of each added or changed key, and None for each removed key."""
    return {
        name: after.get(name)
        for name in before | after
        if after.get(name) != before.get(name)
    }


def _get_latest_rows(segments: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest segment containing it. Matching is null-safe."""
    if len(segments) == 1:
        return segments[0]
    indexed_dfs = [
        extend(segment, _segment=str(index)) for index, segment in enumerate(segments)
    ]
    key_aliases = {f"_changed_{index}": quoted(name) for index, name in enumerate(key)}
    changed_keys_df = project(union_all(indexed_dfs[1:]), "_segment", **key_aliases)
    latest_segment_df = summarize(
        changed_keys_df, *key_aliases, _newest="max(_segment)"
    )
    keys_match = " and ".join(
        f"{column} <=> {alias}" for alias, column in key_aliases.items()
    )
    is_superseded = expr(f"{keys_match} and _segment < _newest")
    retained_df = union_all(indexed_dfs[:-1]).join(
        latest_segment_df, is_superseded, "left_anti"
    )
    return union_all([retained_df.drop("_segment"), segments[-1]])


def _validate_name(name: str) -> str:
    if not name or name != relation_name(name):
        raise ValueError(
            f"A relation name is lower-case words and underscores, not {name!r}."
        )
    return name
