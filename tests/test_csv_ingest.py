"""Tests for line-by-line ingestion of CSV exports."""

import csv
import gzip

from shoptrail.plans import preparation
from shoptrail.sources.outputs import OutputFolder
from shoptrail.sources.schemas import EVENT_SCHEMA
from tests import odd_tables
from tests.builders import simulate_crash_at_run, read_table_rows, write_table
from tests.comparison import assert_same_rows, collect_rows


def _parse_value(text: str, data_type: str):
    if text == "" or data_type == "string":
        return text or None
    parts = text.removeprefix("-").split(".")
    if not all(part.isascii() and part.isdigit() for part in parts):
        raise ValueError(text)
    if data_type == "double":
        return float(text)
    if not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def _parse_csv_line(line: str) -> list | None:
    try:
        [fields] = csv.reader([line], strict=True)
        pairs = zip(fields, EVENT_SCHEMA.fields, strict=True)
        return [
            _parse_value(text, column.dataType.simpleString()) for text, column in pairs
        ]
    except (csv.Error, ValueError):
        return None


def _expected_rows(lines: list[dict]) -> list[tuple]:
    rows = []
    for line in lines:
        if line["line_no"] > 1 and line["line_text"]:
            values = _parse_csv_line(line["line_text"])
            rows.append(
                (
                    line["file_name"],
                    line["line_no"],
                    bool(values),
                    *(values or [None] * 9),
                )
            )
    return rows


def test_line_validation_matches_strict_csv_reader(spark, any_dir):
    result = preparation.ingest_event_csv(spark, any_dir)
    assert_same_rows(
        result.drop("reason"),
        _expected_rows(read_table_rows(any_dir, "event_csv_lines")),
    )
    for accepted, reason in collect_rows(result.select("accepted", "reason")):
        assert reason is None if accepted else reason


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    raw_lines = [
        "header",
        "a,b",
        "t,v,x,2,c,b,1,3,s",
        't,v,1,2,"c,b,1,3,s',
        "t,v,1,2,c,b,1,3,s",
    ]
    lines = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    data_dir = write_table(tmp_path, "event_csv_lines", lines)
    output_dir = f"{tmp_path}/out"
    preparation.ingest_event_csv(spark, data_dir, output_dir)
    assert_same_rows(
        OutputFolder(spark, output_dir).read(preparation.QUARANTINED_LINES),
        [
            ("f", 2, raw_lines[1], "expected 9 fields, found 2"),
            ("f", 3, raw_lines[2], "product_id is not a bigint"),
            ("f", 4, raw_lines[3], "unclosed quote"),
        ],
    )


def test_ingestion_is_idempotent_across_crashes_and_reruns(spark, tmp_path):
    lines = odd_tables.event_csv_lines()
    output_dir = f"{tmp_path}/out"
    data_dir = write_table(tmp_path, "event_csv_lines", lines[::2], part="first")
    preparation.ingest_event_csv(spark, data_dir, output_dir)
    write_table(tmp_path, "event_csv_lines", lines[1::2], part="second")
    with simulate_crash_at_run(1):
        preparation.ingest_event_csv(spark, data_dir, output_dir)
    for _ in range(2):
        result = preparation.ingest_event_csv(spark, data_dir, output_dir)
        assert_same_rows(result.drop("reason"), _expected_rows(lines))


def test_skips_fully_ingested_files_and_resumes_appended_files(spark, tmp_path):
    export_dir = tmp_path / "event_csv_lines"
    format_line = "t,v,1,2,c,b,1,3,{}\n".format
    export_dir.mkdir()
    with gzip.open(export_dir / "done.csv.gz", "wt") as file:
        file.write("header\n" + format_line("a"))
    (export_dir / "open.csv").write_text("header\n" + format_line("b"))
    preparation.ingest_event_csv(spark, str(tmp_path), f"{tmp_path}/out")

    # Deliberately corrupted for the test: opening this file again would fail.
    (export_dir / "done.csv.gz").write_bytes(
        b"?" * (export_dir / "done.csv.gz").stat().st_size
    )
    (export_dir / "open.csv").write_text(
        "header\n" + format_line("b") + format_line("c")
    )
    result = preparation.ingest_event_csv(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(result.select("user_session"), [("a",), ("b",), ("c",)])
