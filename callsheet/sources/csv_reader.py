"""Parallel CSV reader that supports line breaks inside quoted fields.

Spark's CSV source either splits a file at every newline or, in multiline mode, reads the whole file
in one task. This reader always loads a file as splittable text. If a first pass finds a line with
an unclosed quote, the positions of the lines that open and close quotes identify the multiline
records, and only the lines of those records are shuffled.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from callsheet.files import StoragePath
from callsheet.functions.expressions import case_when, flag, literal, is_in, quoted
from callsheet.functions.frames import (
    broadcast_if_small,
    extend,
    project,
    union_all,
    summarize,
)
from callsheet.functions.text import (
    UNCLOSED_QUOTE_PATTERN,
    ends_inside_quotes,
    parse_field,
    is_boolean,
    is_decimal,
    is_integer,
    is_misquoted,
    try_parse,
    split_raw_fields,
)
from callsheet.operators.windows import POSITION, OrderedGroups
from callsheet.scratch import materialize, new_scratch_path
from callsheet.sources.staging import MissingColumnsError

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Empty marker file indicating that a directory holds the part files of a single CSV.
MULTIPART_MARKER = "_CSV_PIECES"

_NOT_EMPTY = "record != ''"

# Bit flags for type inference, so the field types seen in a column can be ORed into one mask.
_INTEGER, _DECIMAL, _BOOLEAN, _TEXT = 1, 2, 4, 8


class MalformedCsvError(ValueError):
    """Raised for a missing header, unbalanced quotes or records wider than the header."""


@dataclass(frozen=True)
class ColumnProfile:
    """A column's inferred type and null count, computed over all records in a file."""

    name: str
    sql_type: str
    null_count: int


@dataclass(frozen=True)
class CsvTable:
    """A CSV header and its non-empty records, held unparsed in the string column ``record``."""

    source: str
    header: tuple[str, ...]
    records: DataFrame

    @classmethod
    def read(cls, path: StoragePath) -> CsvTable:
        """Read a UTF-8 file, or a directory of part files that each start with the header."""
        if not path.exists():
            raise FileNotFoundError(str(path))
        readable_path = _ensure_readable_path(path)
        part_files = readable_path.data_files()
        header_line = _read_first_record(part_files[0], path.name) if part_files else ""
        header = parse_header(path.name, header_line)
        return cls(
            path.name,
            header,
            _read_data_records(readable_path, header_line, len(part_files)).filter(
                _NOT_EMPTY
            ),
        )

    @property
    def columns(self) -> list[str]:
        """Unique column names: duplicates get a numeric suffix and blanks are named by position."""
        names: dict[str, str] = {}
        for index, base_name in enumerate(self.header):
            name = base_name = base_name or f"Unnamed: {index}"
            suffix = 0
            while name.lower() in names:
                suffix += 1
                name = f"{base_name}.{suffix}"
            names[name.lower()] = name
        return list(names.values())

    def profile(self) -> list[ColumnProfile]:
        """Infer each column's type and count its nulls, scanning all records."""
        return profile_columns(self._named_records(), {self.source: self.header})[
            self.source
        ]

    def typed(self, declared_types: Mapping[str, str] | None = None) -> DataFrame:
        """Return all columns cast to their declared type, or their inferred type if undeclared.

        Keys of ``declared_types`` must be lowercase. Values that cannot be parsed as the declared
        type become null.
        """
        declared_types = declared_types or {}
        exprs = {
            name: try_parse(quoted(name), declared_types[name.lower()])
            for name in self.columns
            if name.lower() in declared_types
        }
        if len(exprs) < len(self.header):
            for name, profile in zip(self.columns, self.profile(), strict=True):
                exprs.setdefault(name, f"cast({quoted(name)} as {profile.sql_type})")
        return project(self.text(), **{name: exprs[name] for name in self.columns})

    def select(self, declared_types: Mapping[str, str]) -> DataFrame:
        """Return only the declared columns, matched case-insensitively, plus ``bad_field_count``.

        ``bad_field_count`` is the number of non-null fields in the row that failed to parse.
        """
        available_cols = {name.lower() for name in self.columns}
        if missing_cols := [
            name for name in declared_types if name.lower() not in available_cols
        ]:
            raise MissingColumnsError(self.source, missing_cols)
        exprs = {
            name: try_parse(quoted(name), sql_type)
            for name, sql_type in declared_types.items()
        }
        non_null_count = " + ".join(
            flag(f"{quoted(name)} is not null") for name in declared_types
        )
        parsed_df = project(self.text(), _delivered=non_null_count, **exprs)
        return project(
            parsed_df,
            *declared_types,
            bad_field_count=f"_delivered - ({non_null_count})",
        )

    def text(self) -> DataFrame:
        """Return all columns as untrimmed strings. Missing values and omitted fields are null."""
        exprs = {
            name: parse_field(f"get(fields, {i})")
            for i, name in enumerate(self.columns)
        }
        return project(_fields(self._named_records(), str(len(self.header))), **exprs)

    def _named_records(self) -> DataFrame:
        return extend(self.records, source=literal(self.source))


def parse_header(source: str, header_line: str) -> tuple[str, ...]:
    """Parse the column names from a header line, stripping any byte order mark."""
    names = next(csv.reader([header_line.removeprefix(BYTE_ORDER_MARK)]))
    if not names:
        raise MalformedCsvError(f"{source} has no header.")
    return tuple(names)


def profile_columns(
    records_df: DataFrame, headers: Mapping[str, Sequence[str]]
) -> dict[str, list[ColumnProfile]]:
    """Profile the files in ``headers`` in a single pass over (``source``, ``record``) rows."""
    if not headers:
        return {}
    file_id_cases = (
        (f"source = {literal(source)}", i) for i, source in enumerate(headers)
    )
    filtered_df = records_df.filter(f"{is_in('source', headers)} and {_NOT_EMPTY}")
    indexed_df = extend(
        filtered_df, file=f"int({case_when(*file_id_cases, otherwise=None)})"
    )
    max_fields_expr = (
        f"array({', '.join(str(len(header)) for header in headers.values())})[file]"
    )
    fields_df = _fields(indexed_df, max_fields_expr).selectExpr(
        "file", "posexplode(fields) as (place, raw)"
    )
    type_flag_expr = case_when(
        ("value is null", 0),
        (is_integer("value"), _INTEGER),
        (is_decimal("value"), _DECIMAL),
        (is_boolean("value"), _BOOLEAN),
        otherwise=_TEXT,
    )
    stats_df = summarize(
        extend(fields_df, value=parse_field("raw")),
        "file",
        "place",
        delivered="count(*)",
        present="count(value)",
        kinds=f"bit_or({type_flag_expr})",
    )
    column_stats = {
        (file_id, index): stats for file_id, index, *stats in stats_df.collect()
    }

    def build_profile(file_id: int, index: int, name: str) -> ColumnProfile:
        # Every record has at least one field, so the first column gives the row count.
        row_count, _, _ = column_stats.get((file_id, 0), (0, 0, 0))
        _, non_null_count, type_mask = column_stats.get((file_id, index), (0, 0, 0))
        return ColumnProfile(
            name,
            _infer_column_type(type_mask, row_count - non_null_count),
            row_count - non_null_count,
        )

    return {
        source: [
            build_profile(file_id, index, name) for index, name in enumerate(header)
        ]
        for file_id, (source, header) in enumerate(headers.items())
    }


def _fields(records_df: DataFrame, max_fields_expr: str) -> DataFrame:
    """Split each record into a raw ``fields`` array. Reading a malformed record fails the job."""
    error_message = (
        "source || ' has surplus fields or misplaced quotes in the record: ' || record"
    )
    is_malformed = (
        f"size(parts) > {max_fields_expr} or {is_misquoted('record', 'parts')}"
    )
    split_df = extend(records_df, parts=split_raw_fields("record"))
    return extend(
        split_df, fields=f"if({is_malformed}, raise_error({error_message}), parts)"
    )


def _infer_column_type(type_mask: int, null_count: int) -> str:
    """Map type flags to a SQL type. Nulls widen integers to double and booleans to string."""
    if not null_count:
        non_nullable_types = {0: "string", _BOOLEAN: "boolean", _INTEGER: "bigint"}
        if type_mask in non_nullable_types:
            return non_nullable_types[type_mask]
    return "string" if type_mask & (_BOOLEAN | _TEXT) else "double"


def _ensure_readable_path(path: StoragePath) -> StoragePath:
    """Return the path, or a copy if Spark would skip it as hidden or misread a URI scheme in it."""
    if path.is_folder():
        needs_copy = ":" in path.name and path.pattern != str(path)
    else:
        needs_copy = ":" in path.name or path.is_hidden
    if not needs_copy:
        return path
    copy_path = new_scratch_path(path.spark, "csv")
    path.copy_to(copy_path)
    return copy_path


def _read_first_record(file: StoragePath, source: str) -> str:
    record, limit = "", csv.field_size_limit()
    with file.lines() as lines:
        for line in lines:
            record = (
                f"{record}\n{line}" if record else line.removeprefix(BYTE_ORDER_MARK)
            )
            if record and not re.fullmatch(UNCLOSED_QUOTE_PATTERN, record):
                return record
            if len(record) > limit:
                break
    if record:
        error_message = (
            f"has a quote in its header that is not closed within {limit} characters"
        )
        raise MalformedCsvError(f"{source} {error_message}.")
    return ""


def _read_data_records(
    path: StoragePath, header_line: str, part_count: int
) -> DataFrame:
    """Read the records of a file or directory, dropping the header of each part file."""
    lines_df = path.spark.read.text(path.pattern, lineSep="\n")
    records_df = _strip_carriage_return(lines_df)
    is_header = col("record") == header_line
    header_count, unclosed_quote_count = records_df.agg(
        count_if(is_header), count_if(expr(ends_inside_quotes("record")))
    ).first()
    if unclosed_quote_count:
        records_df = _strip_carriage_return(
            _merge_multiline_records(lines_df, path.name)
        )
        header_count = records_df.filter(is_header).count()
    if header_count < part_count:
        raise MalformedCsvError(
            f"Not all pieces of {path.name} start with the same header line."
        )
    data_df = records_df.filter(~is_header)
    if header_count == part_count:
        return data_df
    # Restore data records that were filtered out because they are identical to the header.
    restored_df = path.spark.range(header_count - part_count).select(
        lit(header_line).alias("record")
    )
    return union_all([data_df, restored_df])


def _strip_carriage_return(lines_df: DataFrame) -> DataFrame:
    strip_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return project(lines_df, record=strip_expr)


def _merge_multiline_records(lines_df: DataFrame, source: str) -> DataFrame:
    """Concatenate the lines of each multiline record into a single row."""
    annotated_df = materialize(
        project(
            lines_df,
            "value",
            piece="_metadata.file_name",
            block="_metadata.file_block_start",
            line="monotonically_increasing_id()",
            opens=ends_inside_quotes("value"),
            stays=ends_inside_quotes("value", begins_quoted=True),
        )
    )
    blocks_df = summarize(
        annotated_df, "piece", "block", size="count(*)", last="max(line)"
    )
    offset_expr = "sum(size) over (partition by piece order by block) - last"
    offsets_df = broadcast_if_small(
        materialize(project(blocks_df, "piece", "block", shift=offset_expr))
    )
    numbered_df = annotated_df.join(offsets_df, ["piece", "block"]).withColumn(
        "line", expr("line + shift")
    )

    # The k-th multiline record in a part file spans quote boundaries 2k - 1 through 2k.
    boundaries_df = OrderedGroups.of(
        materialize(_find_quote_boundaries(numbered_df)), ["piece"], ["line"]
    ).accumulate()
    paired_df = extend(boundaries_df, number=f"({POSITION} + 1) div 2")
    spans_df = summarize(
        paired_df, "piece", "number", first="min(line)", last="max(line)"
    )
    fragments_df = materialize(extend(spans_df, line="explode(sequence(first, last))"))
    if not fragments_df.filter("first = last").isEmpty():
        raise MalformedCsvError(f"{source} has unbalanced quotes.")
    fragments_df = broadcast_if_small(fragments_df.drop("first", "last"))
    merged_df = summarize(
        numbered_df.join(fragments_df, ["piece", "line"]),
        "piece",
        "number",
        value=r"array_join(sort_array(collect_list(struct(line, value))).value, '\n')",
    )
    # Replace fragments with empty records instead of filtering them out, because Spark could
    # evaluate the field validation before that filter.
    flagged_df = numbered_df.join(fragments_df, ["piece", "line"], "left")
    single_line_df = project(flagged_df, value="if(number is null, value, '')")
    return union_all([single_line_df, materialize(project(merged_df, "value"))])


def _find_quote_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return the ``piece`` and ``line`` of each line that enters or exits a quoted field.

    Each line is a transition of the quote state: ``opens`` is true if it ends inside quotes when it
    starts outside them, and ``stays`` if it ends inside quotes when it starts inside them. Most
    lines leave the state unchanged. The remaining transitions are composed within each input
    block, then across the blocks of each part file.
    """
    transitions_df = project(
        lines_df.filter("opens or not stays"),
        "piece",
        "block",
        "line",
        "opens",
        "stays",
    )
    transitions_df = _compose_quote_transitions(
        transitions_df, "partition by piece, block order by line"
    )
    end_state_aggs = {name: f"max_by({name}, line)" for name in ("opens", "stays")}
    part_window = "partition by piece order by block"
    blocks_df = _compose_quote_transitions(
        summarize(transitions_df, "piece", "block", **end_state_aggs), part_window
    )
    start_states_df = project(
        blocks_df,
        "piece",
        "block",
        entered=f"lag(opens, 1, false) over ({part_window})",
    )
    states_df = extend(
        transitions_df.join(start_states_df, ["piece", "block"]),
        quoted="if(entered, stays, opens)",
    )
    prev_state_expr = (
        "coalesce(lag(quoted) over (partition by piece, block order by line), entered)"
    )
    return project(
        extend(states_df, before=prev_state_expr).filter("quoted != before"),
        "piece",
        "line",
    )


def _compose_quote_transitions(
    transitions_df: DataFrame, window_spec: str
) -> DataFrame:
    """Replace ``opens`` and ``stays`` with the cumulative transition up to each row of the window.

    Each transition preserves the quote state, toggles it, or resets it to a fixed value.
    """
    parity_df = extend(
        transitions_df,
        flipped=f"count_if(opens and not stays) over ({window_spec}) % 2 = 1",
    )
    last_reset_expr = (
        f"last(if(opens = stays, opens != flipped, null), true) over ({window_spec})"
    )
    initial_states = {"opens": "false", "stays": "true"}
    return parity_df.withColumns(
        {
            name: expr(f"ifnull({last_reset_expr}, {state}) != flipped")
            for name, state in initial_states.items()
        }
    )
