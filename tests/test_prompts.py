"""Tests for file previews and prompt rendering. All questions and files are synthetic."""

import csv
import io
import json

from shoptrail.operators import prompts
from shoptrail.plans import chats
from shoptrail.sources.tables import read_table
from tests.builders import read_table_rows, write_table
from tests.comparison import assert_same_rows


def test_table_previews_match_csv_module(spark, any_dir):
    expected = []
    for file in read_table_rows(any_dir, "attached_files"):
        separator = {".csv": ",", ".tsv": "\t"}.get(file["file_path"][-4:].lower())
        if separator:
            records = list(
                csv.reader(io.StringIO(file["body"], newline=""), delimiter=separator)
            )
            sample = records[1:31]
            expected.append(
                (file["file_path"], records[0] if records else [], sample, len(sample))
            )
    assert_same_rows(chats.table_file_preview(spark, any_dir), expected)


def test_bare_carriage_return_does_not_terminate_record(spark, tmp_path):
    file = {"file_path": "a.csv", "body": "a\rb,c\r\r\nd\r"}
    previews_df = chats.table_file_preview(
        spark, write_table(tmp_path, "attached_files", [file])
    )
    assert_same_rows(previews_df, [("a.csv", ["a\rb", "c\r"], [["d\r"]], 1)])


def test_valid_requests_render_system_prompt_history_and_question(spark, any_dir):
    valid_requests = (
        chats.prepare_chat_requests(spark, any_dir).filter("status = 'ok'").collect()
    )
    prompts_by_id = {
        row.request_id: row
        for row in chats.render_chat_prompts(spark, any_dir).collect()
    }
    attachment_counts = {
        request["request_id"]: sum(
            entry is not None for entry in request["selected_results"] or []
        )
        for request in read_table_rows(any_dir, "chat_requests")
    }
    assert len(prompts_by_id) == len(valid_requests)
    for request in valid_requests:
        prompt = prompts_by_id[request.request_id]
        system_msg, *history, last_msg = prompt.messages
        assert system_msg == ("system", prompts.SYSTEM_TEXT)
        assert (history, last_msg.role, prompt.model) == (
            request.history,
            "user",
            request.model,
        )
        assert last_msg.content.startswith(
            f"# Question\n{request.question}\n\n# Attached files\n"
        )
        assert (
            len(last_msg.content) <= len(request.question) + prompts.CONTEXT_CHARS + 200
        )
        assert prompt.truncated == last_msg.content.endswith(prompts.BUDGET_NOTE)
        assert prompt.truncated or prompt.files == attachment_counts[request.request_id]


def _render_prompt(spark, base_dir, attachments: list | None, **options):
    files = {"t.csv": "a,b\n1,2\n", "n.md": "A note.", "b.dat": "xyz"}
    write_table(
        base_dir,
        "attached_files",
        [{"file_path": p, "body": b} for p, b in files.items()],
    )
    request = {"request_id": 1, "question": " Why? ", "selected_results": attachments}
    data_dir = write_table(base_dir, "chat_requests", [request])
    tables = (
        read_table(spark, data_dir, name)
        for name in ("chat_requests", "attached_files")
    )
    [row] = prompts.render_prompts(*tables, **options).collect()
    return row, row.messages[-1].content.removeprefix(
        "# Question\nWhy?\n\n# Attached files\n"
    )


def test_each_attachment_type_is_rendered_in_order(spark, tmp_path):
    attachments = [
        {"path": "t.csv", "name": "Table", "type": "models"},
        None,
        {"name": "n.md", "supplemented": True},
        {"path": "b.dat"},
        {"path": "gone.md"},
    ]
    row, context = _render_prompt(spark, tmp_path, attachments)
    table, note, unreadable, missing = context.split("\n\n")
    assert table.startswith(
        "## File 1: Table\nType: models\nPath: t.csv\nSize: 8 bytes\n"
    )
    assert json.loads(table.splitlines()[-2]) == {
        "column_names": ["a", "b"],
        "sample_rows": [["1", "2"]],
        "sample_row_count": 1,
    }
    assert note.startswith("## File 3: n.md\nType: unknown\n")
    assert prompts.SUPPLEMENTED_NOTE in note and note.endswith("```text\nA note.\n```")
    assert unreadable.endswith(prompts.UNREADABLE_FILE_NOTE) and missing.endswith(
        prompts.MISSING_FILE_NOTE
    )
    assert (row.files, row.truncated) == (4, False)


def test_context_budget_truncates_one_section_and_drops_the_rest(spark, tmp_path):
    _, full_context = _render_prompt(spark, tmp_path / "whole", [{"path": "n.md"}] * 3)
    first, second, _ = full_context.split("\n\n")
    row, context = _render_prompt(
        spark, tmp_path / "cut", [{"path": "n.md"}] * 3, budget=len(first) + 10
    )
    assert context == f"{first}\n\n{second[:10]}{prompts.BUDGET_NOTE}"
    assert (row.files, row.truncated) == (2, True)


def test_request_without_attachments_renders_no_files_note(spark, tmp_path):
    row, context = _render_prompt(spark, tmp_path, None)
    assert (context, row.files, row.truncated) == (prompts.NO_FILES_NOTE, 0, False)


def _resolve_path(path: str) -> str | None:
    parts = []
    for part in path.split("/"):
        if part == ".." and not parts:
            return None
        parts = parts[:-1] if part == ".." else parts + [part] * (part not in ("", "."))
    return (
        "/".join(parts)
        if parts[:1] == ["result"] and not path.startswith("/")
        else None
    )


def test_attachment_paths_are_resolved_by_segment(spark, any_dir):
    bodies = {
        row["file_path"]: row["body"]
        for row in read_table_rows(any_dir, "attached_files")
    }
    expected = []
    for request in read_table_rows(any_dir, "chat_requests"):
        for position, entry in enumerate(request["selected_results"] or [], start=1):
            get_field = (entry or {}).get
            path = _resolve_path(
                requested_path := get_field("path") or get_field("name") or ""
            )
            resolution = (
                "malformed" if entry is None else "missing" if path else "refused",
                None,
                None,
            )
            if path in bodies:
                resolution = "found", path, len(bodies[path].encode())
            display_fields = (
                get_field("name") or "未命名文件",
                get_field("type") or "unknown",
            )
            details = requested_path, bool(get_field("supplemented")), *resolution
            expected.append(
                (request["request_id"], position, *display_fields, *details)
            )
    assert_same_rows(chats.resolve_attachments(spark, any_dir), expected)


def test_rejects_path_traversal_outside_result_dir(spark, tmp_path):
    paths_by_status = {
        "found": ["result/é.md", ".//result/x/../é.md/", "other/../result/é.md"],
        "missing": ["result", "result/É.md", "result/..\\secret"],
        "refused": [
            "",
            "/result/é.md",
            "../result/é.md",
            "result/../secret",
            "x/../../result",
        ],
    }
    cases = [
        (path, status) for status in paths_by_status for path in paths_by_status[status]
    ]
    attachments = [{"path": path} for path, _ in cases]
    write_table(
        tmp_path, "chat_requests", [{"request_id": 1, "selected_results": attachments}]
    )
    files = [{"file_path": path, "body": "é"} for path in ("result/é.md", "secret")]
    result = chats.resolve_attachments(
        spark, write_table(tmp_path, "attached_files", files)
    )
    expected = [
        (path, status, 2 if status == "found" else None) for path, status in cases
    ]
    assert_same_rows(result.select("requested_path", "status", "size_bytes"), expected)
