"""Test the supported input formats and the write semantics of the output folder."""

import csv
import os
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.session import get_checkpoint_dir, create_small_dataframe
from shoptrail.sources import outputs
from shoptrail.sources.outputs import MissingOutputError, OutputFolder
from shoptrail.sources.schemas import EVENT_COLUMNS
from shoptrail.sources.tables import SchemaMismatchError, read_table
from tests.builders import make_event, override_spark_conf
from tests.comparison import assert_same_rows


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    row = make_event(price="cheap")
    del row["brand"]
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "shop_events.parquet")
    expected_error = (
        "brand should be string but is missing; price should be double but is string"
    )
    with pytest.raises(SchemaMismatchError, match=expected_error):
        read_table(spark, str(tmp_path), "shop_events")


def test_read_table_supports_csv(spark, tmp_path):
    rows = [make_event(brand='acme, "the best"'), make_event(category_code=None)]
    with open(tmp_path / "shop_events.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, EVENT_COLUMNS)
        writer.writeheader()
        writer.writerows(rows)
    assert_same_rows(read_table(spark, str(tmp_path), "shop_events"), rows)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    exports = {
        "big.csv": [f"line {n}" if n % 7 else "" for n in range(300)],
        "may/a+b c.csv": ["é", "y"],
        "_late/_june.csv": ["x", "", "z"],
    }
    for name, lines in exports.items():
        path = tmp_path / "event_csv_lines" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\r\n".join(lines).encode())
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines_df = read_table(spark, str(tmp_path), "event_csv_lines")
    expected = [
        (name, *line) for name in exports for line in enumerate(exports[name], start=1)
    ]
    assert_same_rows(lines_df, expected)


def test_chats_and_attachments_are_read_as_whole_files(spark, tmp_path):
    for name in ("chat_files/草稿 1.json", "attached_files/result/100%.md"):
        path = tmp_path / name
        path.parent.mkdir(parents=True)
        # Synthetic content; the last byte is deliberately invalid UTF-8.
        path.write_bytes(b"{\n}\xff")
        os.utime(path, (86400, 86400))
    body = "{\n}\N{REPLACEMENT CHARACTER}"
    chats_df = read_table(spark, str(tmp_path), "chat_files")
    attachments_df = read_table(spark, str(tmp_path), "attached_files")
    assert_same_rows(chats_df, [("草稿 1.json", datetime(1970, 1, 2), body)])
    assert_same_rows(attachments_df, [("result/100%.md", body)])


def _pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_run_commits_tables_atomically(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with folder.run("job") as run:
        run.write("first", _pairs(spark, ("a", 1)))
    with pytest.raises(OSError), folder.run("job") as run:
        run.write_all({"first": _pairs(spark, ("a", 2)), "second": _pairs(spark)})
        raise OSError("staged stop")

    reopened = OutputFolder(spark, str(tmp_path))
    with pytest.raises(MissingOutputError, match="second"):
        reopened.read("second")
    with reopened.run("job") as run:
        run.append("first", _pairs(spark, ("a", 3)))
    assert_same_rows(reopened.read("first"), [("a", 1), ("a", 3)])


def test_overwriting_table_does_not_delete_files(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    for value in (1, 2):
        existing_paths = set(tmp_path.rglob("*"))
        with folder.run("job") as run:
            run.write("table", _pairs(spark, ("a", value)))
        assert existing_paths < set(tmp_path.rglob("*"))
    assert_same_rows(folder.read("table"), [("a", 2)])


def test_upserts_replace_all_rows_per_key_and_compact_at_run_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_UPSERT_RUNS", 3)
    folder, expected = OutputFolder(spark, str(tmp_path)), []
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [],
        [("c", 1), ("a", 4)],
        [("b", 5), ("b", 6)],
    ]
    for batch in batches:
        with folder.run("job") as run:
            run.upsert("table", _pairs(spark, *batch), ["key"])
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_same_rows(folder.read("table"), expected)
        assert len(folder.runs_of("table")) <= 3


def test_small_upserts_are_compacted_without_rewriting_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_UPSERT_RUNS", 3)
    folder = OutputFolder(spark, str(tmp_path))
    base_df = spark.range(50_000).selectExpr("id", "id AS value")
    with folder.run("job") as run:
        run.write_keyed("table", base_df, ["id"])
    for i in range(1, 5):
        with folder.run("job") as run:
            run.upsert(
                "table",
                create_small_dataframe(spark, [(i % 3, -i)], base_df.schema),
                ["id"],
            )
    assert [run.number for run in folder.runs_of("table")] == [1, 4, 5]
    assert_same_rows(
        folder.read("table").filter("id < 4"), [(0, -3), (1, -4), (2, -2), (3, 3)]
    )
    assert not spark.catalog.listTables()


def test_csv_export_round_trips_special_strings(spark, tmp_path):
    texts = ["", " a ", '"', '""', "a,b", "\\", '\\"', "\n", "a\r\nb", "a\rb"]
    texts += ["#", "\0", "key", "null", "茶🎁"]
    rows = [(text, i) for i, text in enumerate(texts)]
    with OutputFolder(spark, str(tmp_path)).run("job") as run:
        assert_same_rows(run.export_csv("export", _pairs(spark, *rows)), rows)


def test_outputs_default_to_checkpoint_dir(spark, tmp_path):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    session = SimpleNamespace(conf=conf, sparkContext=spark.sparkContext)
    assert get_checkpoint_dir(session) == str(tmp_path)
    assert OutputFolder(spark).path.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
