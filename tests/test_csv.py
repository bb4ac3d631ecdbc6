"""Tests for reading and writing CSV. All file contents, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from callsheet.files import StoragePath
from callsheet.plans.catalog import open_relations
from callsheet.plans.load import (
    load_with_schema,
    load_folder,
    get_load_order,
    profile_landing,
)
from callsheet.schemas import BUREAU_BALANCE
from callsheet.sources.csv_reader import BYTE_ORDER_MARK, CsvTable, MalformedCsvError
from callsheet.sources.csv_writer import PREVIOUS_EXPORTS_DIR, write_csv
from callsheet.sources.staging import MissingColumnsError
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    frame,
    collect_by_key,
    records,
    settings,
)

JOB_FAILURES = (MalformedCsvError, PySparkException, Py4JJavaError)


def read(spark, tmp_path, content, file_name="file.csv"):
    (tmp_path / file_name).write_bytes(content.encode())
    return CsvTable.read(StoragePath(spark, tmp_path / file_name))


def make_edge_case_rows(count):
    rng = random.Random(count)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\n\n",
        "\r\n",
        "é",
        "📞",
        "#",
        "id,left,right\n",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 5, 40]))) or None

    rows = [
        {"id": str(id_), "left": random_text(), "right": random_text()}
        for id_ in range(count)
    ]
    return [*rows, {"id": "long", "left": 'x"\n' * 3_000, "right": None}, rows[0]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_input_splits(
    spark, tmp_path, tiny_slices, line_end
):
    rows = make_edge_case_rows(300)
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(rows[0]), lineterminator=line_end)
    writer.writeheader()
    writer.writerows(rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        table = read(spark, tmp_path, BYTE_ORDER_MARK + buffer.getvalue())
        assert_same_rows(records(table.text()), rows)


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    lines = ['1,32" tv', "2,ok", '3,40" tv']
    table = read(spark, tmp_path, "\n".join(['id,size in "', *lines]))
    assert sorted(map(tuple, table.typed().collect())) == [
        (1, '32" tv'),
        (2, "ok"),
        (3, '40" tv'),
    ]


def test_unescaped_quotes_with_line_breaks_match_python_csv_reader(spark, tmp_path):
    rng = random.Random(5)
    multi_split_field = '"' + "z\n" * 300 + '"'
    fields = [
        "x",
        'a"',
        'a""b"',
        '"\n"',
        '"a\n\nb,c\n"',
        '",\n"""',
        '"""\n,"',
        multi_split_field,
    ]
    content = "\n".join(
        ["a,b,c", *(",".join(rng.choices(fields, k=3)) for _ in range(60))]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = records(read(spark, tmp_path, content).text())
    assert_same_rows(actual, list(csv.DictReader(io.StringIO(content))))


def test_single_multiline_record_does_not_shuffle_other_lines(spark, tmp_path):
    table = read(spark, tmp_path, 'a,b\n1,"two\nlines"\n' + "2,plain\n" * 500)
    assert "hashpartitioning" not in get_executed_plan(table.records)
    assert sorted(map(tuple, table.typed().collect())) == [
        (1, "two\nlines"),
        *[(2, "plain")] * 500,
    ]


def test_pads_short_records_skips_blank_lines_and_keeps_repeated_headers(
    spark, tmp_path
):
    table = read(spark, tmp_path, '\n"a",b\n1\n\n"a",b\n,\n2,3')
    expected = [("1", None), ("a", "b"), (None, None), ("2", "3")]
    assert sorted(map(tuple, table.text().collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(
    "content",
    ["a,b\n1,2,3\n", "a,b\n1,2,\n", 'a,b\n1,"open\n2,3\n', 'a,b\n"x"y,2\n', ""],
)
def test_malformed_file_raises(spark, tmp_path, content):
    with pytest.raises(JOB_FAILURES, match="file.csv"):
        read(spark, tmp_path, content).typed().collect()


# Column name -> (raw field values, expected type, expected null count).
TYPE_INFERENCE_CASES = {
    "whole": (["1", " -2 ", '"+3"'], "bigint", 0),
    "limits": (["9223372036854775807", "-9223372036854775808", "007"], "bigint", 0),
    "too big": (["9223372036854775808", "1", "2"], "double", 0),
    "gappy": (["1", "NA", '"N/A"'], "double", 2),
    "decimal": (["1.", ".5", "-2E+3"], "double", 0),
    "void": (["", "null", "<NA>"], "double", 3),
    "flag": (["True", "FALSE", "true"], "boolean", 0),
    "gappy flag": (["True", "None", "false"], "string", 1),
    "mixed": (["true", "1", "0"], "string", 0),
    "date": (["2021-09-18", "2021-09-19", "nan"], "string", 1),
    "padded token": ([" NA", "1", "2"], "string", 0),
    "suffix": (["1d", "2", "3"], "string", 0),
    "infinite": (["Infinity", "2", "3"], "string", 0),
    "hexadecimal": (["0x1p3", "2", "3"], "string", 0),
    "tab": (["1\t", "2", "3"], "string", 0),
    "sign": (["-", "2", "3"], "string", 0),
}


def test_infers_column_types_from_all_records(spark, tmp_path):
    lines = [
        TYPE_INFERENCE_CASES,
        *zip(*(fields for fields, _, _ in TYPE_INFERENCE_CASES.values())),
    ]
    table = read(spark, tmp_path, "\n".join(map(",".join, lines)))
    profile = {
        column.name: (column.sql_type, column.null_count) for column in table.profile()
    }
    assert profile == {
        name: (sql_type, null_count)
        for name, (_, sql_type, null_count) in TYPE_INFERENCE_CASES.items()
    }

    typed_rows = collect_by_key(table.typed(), "whole")
    assert [typed_rows[key]["decimal"] for key in (1, -2, 3)] == [1.0, 0.5, -2000.0]
    assert (typed_rows[1]["limits"], typed_rows[1]["padded token"]) == (
        2**63 - 1,
        " NA",
    )
    assert typed_rows[-2]["flag"] is False


def test_resolves_schema_columns_by_name_and_counts_invalid_values(spark, tmp_path):
    cast_cases = {
        "7.0": 7,
        " +7 ": 7,
        "7.": 7,
        "1.5e3": 1500,
        "9007199254740993.00": 2**53 + 1,
        "7.5": None,
        "7.0000000000000000000001": None,
        "1e-30": None,
        "1e400": None,
        "9223372036854775808": None,
        "seven": None,
    }
    lines = [
        "Extra,STATUS,Months_Balance,SK_ID_BUREAU",
        *(f"x,{n},{n},NA" for n in cast_cases),
    ]
    (tmp_path / "months.csv").write_text("\n".join(lines))
    loaded_df = load_with_schema(
        spark, tmp_path / "months.csv", BUREAU_BALANCE, tmp_path / "warehouse"
    )
    assert {tuple(row) for row in loaded_df.collect()} == {
        (None, value, text, int(value is None)) for text, value in cast_cases.items()
    }
    with pytest.raises(MissingColumnsError, match="status"):
        read(spark, tmp_path, "sk_id_bureau,months_balance\n").select(
            BUREAU_BALANCE.types
        )


def test_duplicate_and_blank_headers_get_unique_names(spark, tmp_path):
    table = read(spark, tmp_path, "a,A,,a.b`c\n1,2,3,4\n")
    assert records(table.typed()) == [{"a": 1, "A.1": 2, "Unnamed: 2": 3, "a.b`c": 4}]


def test_load_order_is_staging_then_data_dictionaries_then_other_files():
    file_names = [
        "z.csv",
        "My - File.csv",
        "POS_CASH_balance.csv",
        "bureau.csv",
        "x.CSV",
        "old/a.csv",
    ]
    assert get_load_order([*file_names, "x_columns_description.csv"]) == [
        ("bureau.csv", "bureau"),
        ("POS_CASH_balance.csv", "pos_cash_balance"),
        ("x_columns_description.csv", "x_columns_description"),
        ("My - File.csv", "my_file"),
        ("z.csv", "z"),
    ]


def test_load_folder_is_atomic_and_idempotent(spark, tmp_path):
    files = {
        "Notes [Q3] 100%.csv": "id,text\n1,a\n1,a\n",
        "_Late-Fees.csv": "fee\n1\n2\n3\n",
        "late_fees.csv": "fee\n9\n",
        "headed.csv": "a,b\n",
        "notes 10:30.csv": "a\n1\n",
        "old.csv/bureau.csv": "a\n1\n",
        "older.csv/part-1.csv": "a\n1\n",
        "log.txt": "a\n1\n",
    }
    data_dir = tmp_path / "data"
    warehouse_dir = tmp_path / "warehouse"
    for name, content in files.items():
        (data_dir / name).parent.mkdir(exist_ok=True)
        (data_dir / name).write_text(content)

    load_folder(spark, data_dir, warehouse_dir)
    assert [
        tuple(row) for row in load_folder(spark, data_dir, warehouse_dir).collect()
    ] == [
        ("headed.csv", "headed", 1, 0, 2),
        ("_Late-Fees.csv", "late_fees", 2, 3, 1),
        ("late_fees.csv", "late_fees", 3, 1, 1),
        ("notes 10:30.csv", "notes_10_30", 4, 1, 1),
        ("Notes [Q3] 100%.csv", "notes_q3_100", 5, 2, 2),
    ]
    (data_dir / "late_fees.csv").write_text("fee\n5\n")
    (data_dir / "headed.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(JOB_FAILURES):
        load_folder(spark, data_dir, warehouse_dir)

    tables = open_relations(spark, warehouse_dir)
    assert records(tables["late_fees"]) == [{"fee": 9}]
    assert tables["notes_q3_100"].count() == 2
    assert tables["headed"].dtypes == [("a", "string"), ("b", "string")]


def test_empty_folder_loads_no_tables(spark, tmp_path):
    assert load_folder(spark, tmp_path, tmp_path / "warehouse").count() == 0


def test_missing_folder_or_empty_table_name_fails_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        load_folder(spark, tmp_path / "mistyped", tmp_path / "warehouse")
    for name in ("---.csv", "bureau.csv"):
        (tmp_path / name).write_text("a\n1\n")
    with pytest.raises(ValueError, match="---.csv"):
        load_folder(spark, tmp_path, tmp_path / "warehouse")
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("name", ["_notes.csv", "notes: [].csv", "notes:.csv"])
def test_exported_part_files_load_as_one_table_and_text_columns_stay_strings(
    spark, tmp_path, name
):
    rows = [{"Note": "007", "day": "20210105"}, {"Note": None, "day": None}]
    df = frame(spark, "Note string, day string", rows).repartition(2)
    write_csv(df, StoragePath(spark, tmp_path / "data" / "notes.csv"))
    (tmp_path / "data" / "notes.csv").rename(tmp_path / "data" / name)
    load_folder(
        spark, tmp_path / "data", tmp_path / "warehouse", text_columns=["note", "DAY"]
    )
    assert_same_rows(
        records(open_relations(spark, tmp_path / "warehouse")["notes"]), rows
    )


def test_profiles_delivery_from_landing_tables(spark):
    files = [
        ("A.csv", "old"),
        ("a.csv", f"{BYTE_ORDER_MARK}Id,Paid On"),
        ("b.txt", "c"),
    ]
    lines = [
        ("a.csv", "1,x"),
        ("a.csv", ""),
        ("a.csv", "2"),
        ("A.csv", "1"),
        ("b.txt", '"'),
    ]
    profile_df = profile_landing(
        frame(spark, "file_name string, header_line string", files),
        frame(spark, "file_name string, record_text string", lines),
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        ("a", 1, "Id", "bigint", 0),
        ("a", 2, "Paid On", "string", 1),
    ]


def read_exported_rows(export_dir):
    rows = []
    for part_file in export_dir.glob("part-*.csv"):
        assert part_file.read_bytes().startswith(BYTE_ORDER_MARK.encode())
        with part_file.open(encoding="utf-8-sig", newline="") as file:
            rows += [
                {k: text or None for k, text in row.items()}
                for row in csv.DictReader(file)
            ]
    return rows


def test_export_round_trips_values_and_overwrites_larger_export(spark, tmp_path):
    rows = make_edge_case_rows(100)
    export_dir = tmp_path / "notes.csv"
    schema = "id string, left string, right string"
    write_csv(frame(spark, schema, rows).repartition(3), StoragePath(spark, export_dir))
    assert_same_rows(read_exported_rows(export_dir), rows)
    assert_same_rows(
        records(CsvTable.read(StoragePath(spark, export_dir)).text()), rows
    )

    write_csv(
        frame(spark, schema, rows[:2]).coalesce(1), StoragePath(spark, export_dir)
    )
    assert_same_rows(read_exported_rows(export_dir), rows[:2])
    assert_same_rows(
        records(CsvTable.read(StoragePath(spark, export_dir)).text()), rows[:2]
    )
    (previous_export,) = (tmp_path / PREVIOUS_EXPORTS_DIR).iterdir()
    assert_same_rows(read_exported_rows(previous_export), rows)


def test_export_overwrites_existing_single_file(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("id\nold\n")
    write_csv(spark.range(1), StoragePath(spark, tmp_path / "ids.csv"))
    assert read_exported_rows(tmp_path / "ids.csv") == [{"id": "0"}]


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_interrupted_export_never_mixes_old_and_new_rows(
    spark, tmp_path, monkeypatch, stop_at
):
    export_dir = tmp_path / "ids.csv"
    original_move = StoragePath.move_to
    move_targets = []
    write_csv(spark.range(0, 40, 1, 4), StoragePath(spark, export_dir))
    old_rows = read_exported_rows(export_dir)

    def interrupting_move(path, target, **kwargs):
        move_targets.append(target)
        assert_same_rows(
            read_exported_rows(export_dir), old_rows if export_dir.exists() else []
        )
        if len(move_targets) == stop_at:
            raise KeyboardInterrupt
        original_move(path, target, **kwargs)

    monkeypatch.setattr(StoragePath, "move_to", interrupting_move)
    with pytest.raises(KeyboardInterrupt):
        write_csv(spark.range(100, 140, 1, 4), StoragePath(spark, export_dir))
    assert_same_rows(read_exported_rows(export_dir), old_rows)


@pytest.mark.parametrize("rows", [[], [(None,), (1.5,)]])
def test_single_column_export_keeps_header_and_null_rows(spark, tmp_path, rows):
    export_dir = StoragePath(spark, tmp_path / "fees.csv")
    write_csv(frame(spark, "fee double", rows), export_dir)
    table = CsvTable.read(export_dir)
    assert (table.header, table.records.count()) == (("fee",), len(rows))
