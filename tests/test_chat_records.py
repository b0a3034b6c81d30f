"""Tests for chat history against a reference that processes files and saves sequentially."""

import json
import os
import string
from datetime import UTC, datetime

import pytest

from shoptrail.plans import chats
from shoptrail.sources.outputs import OutputFolder
from tests import odd_tables
from tests.builders import simulate_crash_at_run, read_table_rows, write_table
from tests.comparison import assert_same_rows, collect_rows

TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def _parse_json_object(body: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def _get_first_nonempty_string(record: dict, *keys: str) -> str:
    values = (record.get(key) for key in keys)
    return next((value for value in values if isinstance(value, str) and value), "")


def _filter_dicts(values) -> list[dict]:
    return (
        [item for item in values if isinstance(item, dict)]
        if isinstance(values, list)
        else []
    )


def _extract_turns(messages) -> list[tuple[str, str]]:
    turns = [
        (
            _get_first_nonempty_string(msg, "role"),
            _get_first_nonempty_string(msg, "content")[:8000],
        )
        for msg in _filter_dicts(messages)
    ]
    return [
        (role, content)
        for role, content in turns
        if role in ("user", "assistant") and content
    ]


def _sanitize_id(raw_id: str) -> str:
    stem = raw_id.removesuffix(".json")
    return stem if set(stem) <= set(string.ascii_letters + string.digits + "_-") else ""


def _is_history_file(name: str) -> bool:
    return name.endswith(".json") and not name.startswith(".")


def _replay_saves(files: list[dict], saves: list[dict]) -> list[tuple]:
    records, invalid_files = {}, set()
    for file in files:
        record = _parse_json_object(file["body"])
        if record is None:
            invalid_files.add(file["file_name"])
            continue
        records[file["file_name"]] = {
            "created_at": _get_first_nonempty_string(record, "created_at")
            or file["modified_at"].strftime(TIMESTAMP_FORMAT),
            "model": _get_first_nonempty_string(record, "model"),
            "attachments": record.get("selected_results"),
            "messages": record.get("messages"),
        }
    for save in sorted(saves, key=lambda save: (save["received_at"], save["save_id"])):
        generated_id = save["received_at"].strftime("history_%Y%m%d_%H%M%S_%f")
        name = (
            _sanitize_id(_get_first_nonempty_string(save, "id", "history_id"))
            or generated_id
        ) + ".json"
        if name in invalid_files:
            continue
        now = save["received_at"].strftime(TIMESTAMP_FORMAT)
        record = records.setdefault(name, {"created_at": save["created_at"] or now})
        record.update(updated_at=now, saves=record.get("saves", 0) + 1)
        record["model"] = save["model"] or record.get("model") or "helper-large"
        if save["selected_results"]:
            record["attachments"] = save["selected_results"]
        if save["messages"] is not None:
            record["messages"] = save["messages"]
    return [
        (
            name,
            *(
                record[field]
                for field in ("created_at", "updated_at", "model", "saves")
            ),
            len(_filter_dicts(record.get("attachments"))),
            [content for _, content in _extract_turns(record.get("messages"))],
        )
        for name, record in records.items()
        if "saves" in record
    ]


def test_load_returns_status_and_fields_for_every_file(spark, any_dir, tmp_path):
    expected, expected_turns = [], []
    for file in read_table_rows(any_dir, "chat_files"):
        name, record = file["file_name"], _parse_json_object(file["body"])
        if not _is_history_file(name) or record is None:
            expected.append(
                (name, "invalid" if _is_history_file(name) else "ignored", *[None] * 4)
            )
            continue
        modified_at = file["modified_at"].strftime(TIMESTAMP_FORMAT)
        model = record.get("model")
        expected.append(
            (
                name,
                "ok",
                _sanitize_id(_get_first_nonempty_string(record, "id"))
                or name.removesuffix(".json"),
                _get_first_nonempty_string(record, "created_at") or modified_at,
                _get_first_nonempty_string(record, "updated_at") or modified_at,
                model if isinstance(model, str) else None,
            )
        )
        expected_turns.append(
            (name, [content for _, content in _extract_turns(record.get("messages"))])
        )

    assert_same_rows(chats.load_chat_history(spark, any_dir, str(tmp_path)), expected)
    folder = OutputFolder(spark, str(tmp_path))
    assert_same_rows(
        folder.read(chats.CHAT_RECORDS).select("file_name", "messages.content"),
        expected_turns,
    )
    assert_same_rows(
        folder.read(chats.QUARANTINED_FILES).select("file_name"),
        [row[:1] for row in expected if row[1] == "invalid"],
    )


def _expected_index(data_dir: str) -> list[tuple]:
    files = read_table_rows(data_dir, "chat_files")
    files.sort(key=lambda file: (-file["modified_at"].timestamp(), file["file_name"]))
    rows = []
    for file in files:
        record = _parse_json_object(file["body"])
        if _is_history_file(file["file_name"]) and record is not None:
            turns = _extract_turns(record.get("messages"))
            question = next(
                (content for role, content in turns if role == "user"), "未命名历史对话"
            )
            attachment_names = [
                _get_first_nonempty_string(
                    attachment, "name", "file_name", "path", "file_path"
                )
                or "未命名结果"
                for attachment in _filter_dicts(record.get("selected_results"))
            ]
            rows.append(
                (
                    file["file_name"],
                    len(rows) + 1,
                    question,
                    len(turns),
                    attachment_names,
                )
            )
    return rows


def test_index_lists_valid_chats_newest_first(spark, any_dir):
    assert_same_rows(chats.chat_history_index(spark, any_dir), _expected_index(any_dir))


@pytest.mark.usefixtures("as_if_large")
def test_index_is_numbered_across_partitions(spark, odd_dir):
    assert_same_rows(chats.chat_history_index(spark, odd_dir), _expected_index(odd_dir))


def _normalize_message(message: dict) -> tuple:
    keys = "role", "content", "reasoning", "created_at", "model"
    return (
        *(_get_first_nonempty_string(message, key)[:8000] for key in keys),
        message.get("is_error") is True,
    )


def _normalize_attachment(attachment: dict) -> tuple:
    return (
        _get_first_nonempty_string(attachment, "type", "category", "file_type")
        or "unknown",
        _get_first_nonempty_string(attachment, "category", "type", "file_type")
        or "unknown",
        _get_first_nonempty_string(attachment, "name", "file_name", "path", "file_path")
        or "未命名结果",
        _get_first_nonempty_string(
            attachment, "path", "file_path", "name", "file_name"
        ),
        _get_first_nonempty_string(attachment, "created_at", "file_created_at"),
        attachment.get("supplemented") is True,
    )


def _read_chat_records(data_dir: str) -> dict[str, tuple | None]:
    """Map file names to ID, timestamps, model, messages and attachments, or ``None`` if invalid."""
    records = {}
    for file in read_table_rows(data_dir, "chat_files"):
        name, record = file["file_name"], _parse_json_object(file["body"])
        records[name] = None
        if record is not None:
            modified_at, messages = file["modified_at"].strftime(
                TIMESTAMP_FORMAT
            ), record.get("messages")
            records[name] = (
                _sanitize_id(_get_first_nonempty_string(record, "id"))
                or name.removesuffix(".json"),
                *(
                    _get_first_nonempty_string(record, key) or modified_at
                    for key in ("created_at", "updated_at")
                ),
                record["model"] if isinstance(record.get("model"), str) else None,
                [
                    _normalize_message(msg)
                    for msg in _filter_dicts(messages)
                    if _extract_turns([msg])
                ],
                [
                    _normalize_attachment(attachment)
                    for attachment in _filter_dicts(record.get("selected_results"))
                ],
            )
    return records


def test_summaries_extend_index_with_ids_timestamps_and_paths(spark, any_dir):
    records = _read_chat_records(any_dir)
    expected = []
    for name, position, question, turn_count, _ in _expected_index(any_dir):
        attachments = [
            (file_type, display_name, path)
            for file_type, _, display_name, path, *_ in records[name][-1]
        ]
        expected.append(
            (name, position, *records[name][:3], question, turn_count, attachments)
        )
    assert_same_rows(chats.chat_history_summaries(spark, any_dir), expected)


def _expected_fetches(data_dir: str) -> list[tuple]:
    records = _read_chat_records(data_dir)
    saves = read_table_rows(data_dir, "chat_saves")
    rows = []
    for requested_id in {
        _get_first_nonempty_string(save, "id", "history_id") for save in saves
    }:
        name = _sanitize_id(requested_id) + ".json"
        if not _sanitize_id(requested_id) or name not in records:
            rows.append((requested_id, "history not found", *[None] * 7))
        elif records[name] is None:
            rows.append((requested_id, "history file invalid", *[None] * 7))
        else:
            rows.append((requested_id, "ok", name, *records[name]))
    return rows


def test_fetch_returns_full_chat_or_reports_missing_or_invalid(spark, any_dir):
    assert_same_rows(
        chats.fetch_chats_by_id(spark, any_dir), _expected_fetches(any_dir)
    )


def test_every_json_file_can_be_fetched_and_upserted(spark, tmp_path):
    files = odd_tables.chat_files()
    now = datetime(2025, 5, 1, tzinfo=UTC)
    saves = [
        {"save_id": i, "received_at": now, "id": f["file_name"]}
        for i, f in enumerate(files)
    ]
    write_table(tmp_path, "chat_saves", saves)
    data_dir = write_table(tmp_path, "chat_files", files)
    assert_same_rows(
        chats.fetch_chats_by_id(spark, data_dir), _expected_fetches(data_dir)
    )
    expected = _replay_saves(files, read_table_rows(data_dir, "chat_saves"))
    assert_same_rows(chats.upsert_chat_history(spark, data_dir), expected)


def test_directory_and_table_sources_return_same_rows(spark, tmp_path):
    bodies = {
        "a.json": "{}",
        "_b.json": '{"id": "b"}',
        "c.json": "",
        ".d.json": "{}",
        "_e=1": "",
    }
    (tmp_path / "chat_files").mkdir()
    for name, body in bodies.items():
        (tmp_path / "chat_files" / name).write_text(body)
        os.utime(tmp_path / "chat_files" / name, (86400, 86400))
    mtime = datetime(1970, 1, 2, tzinfo=UTC)
    rows = [
        {"file_name": name, "modified_at": mtime, "body": body}
        for name, body in bodies.items()
    ]
    expected = chats.load_chat_history(
        spark, write_table(tmp_path / "table", "chat_files", rows)
    )
    assert_same_rows(chats.load_chat_history(spark, str(tmp_path)), expected)


def test_upsert_matches_sequential_replay_of_saves(spark, any_dir):
    expected = _replay_saves(
        read_table_rows(any_dir, "chat_files"), read_table_rows(any_dir, "chat_saves")
    )
    assert_same_rows(chats.upsert_chat_history(spark, any_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_late_and_replayed_saves_are_applied_exactly_once(spark, tmp_path):
    files = odd_tables.chat_files()
    saves = odd_tables.chat_saves()
    output_dir = f"{tmp_path}/out"
    data_dir = write_table(tmp_path, "chat_files", files)
    chats.load_chat_history(spark, data_dir, output_dir)
    initial_rows = collect_rows(
        OutputFolder(spark, output_dir).read(chats.CHAT_RECORDS)
    )

    write_table(tmp_path, "chat_saves", saves[::2], part="first")
    chats.upsert_chat_history(spark, data_dir, output_dir)
    write_table(tmp_path, "chat_saves", saves[1::2], part="second")
    with simulate_crash_at_run(1):
        chats.upsert_chat_history(spark, data_dir, output_dir)
    expected = _replay_saves(files, saves)
    for _ in range(2):
        assert_same_rows(
            chats.upsert_chat_history(spark, data_dir, output_dir), expected
        )

    folder = OutputFolder(spark, output_dir)
    upserted_files = {row[0] for row in expected}
    unchanged_rows = [row for row in initial_rows if row[0] not in upserted_files]
    assert unchanged_rows
    assert_same_rows(
        folder.read(chats.CHAT_RECORDS).filter("saves = 0"), unchanged_rows
    )
    rejected_count = len(saves) - sum(row[4] for row in expected)
    assert folder.read(chats.QUARANTINED_SAVES).count() == rejected_count > 0
