"""Write CSV exports that spreadsheet and dashboard tools recognize as UTF-8."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from callsheet.files import StoragePath
from callsheet.functions.expressions import quoted
from callsheet.functions.frames import project
from callsheet.sources.csv_reader import BYTE_ORDER_MARK, MULTIPART_MARKER

# Replaced exports are archived in this directory, next to the current exports.
PREVIOUS_EXPORTS_DIR = "_earlier"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(df: DataFrame, output_dir: StoragePath) -> None:
    """Write CSV part files in parallel, each with a byte-order mark and a header.

    The completed directory replaces any previous export (file or directory), so readers never see
    a mix of old and new rows. The previous export is archived in ``PREVIOUS_EXPORTS_DIR``.
    """
    with output_dir.parent.working_folder() as temp_dir:
        parts_dir = temp_dir / "pieces"
        _write_part_files(df, parts_dir)
        (parts_dir / MULTIPART_MARKER).write_text("")
        backup_path = (
            output_dir.parent
            / PREVIOUS_EXPORTS_DIR
            / f"{output_dir.name}-{uuid4().hex[:16]}"
        )
        try:
            if output_dir.exists():
                backup_path.parent.make_folder()
                output_dir.move_to(backup_path)
            parts_dir.move_to(output_dir)
        finally:
            if backup_path.exists() and not output_dir.exists():
                backup_path.move_to(output_dir)


def _write_part_files(df: DataFrame, path: StoragePath) -> None:
    first_col, *other_cols = df.columns
    if any(character in first_col for character in ',"\r\n'):
        raise ValueError(
            f"Rename or move the first column, whose name needs quotes: {first_col}"
        )
    # A row with a single null column would be written as an empty line, which readers skip.
    first_expr = (
        quoted(first_col)
        if other_cols
        else f"coalesce(string({quoted(first_col)}), '')"
    )
    bom_df = project(
        df,
        **{BYTE_ORDER_MARK + first_col: first_expr},
        **{n: quoted(n) for n in other_cols},
    )
    bom_df.write.options(**_CSV_OPTIONS).csv(str(path))
