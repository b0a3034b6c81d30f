"""DuckDB reference queries for the ``chats`` jobs that do not parse file bodies."""

IS_USABLE = "m.role IN ('user', 'assistant') AND m.content <> ''"

CHAT_ID_VALIDATION = r"""
SELECT save_id, raw_id, regexp_full_match(stem, '[A-Za-z0-9_-]+') AS is_valid,
       CASE WHEN is_valid THEN stem ELSE '' END AS chat_id
FROM (
    SELECT save_id, coalesce(nullif(id, ''), history_id, '') AS raw_id,
           CASE WHEN ends_with(raw_id, '.json') THEN raw_id[:-6] ELSE raw_id END AS stem
    FROM chat_saves
)
"""

NORMALIZED_MESSAGES = f"""
SELECT save_id, row_number() OVER (PARTITION BY save_id ORDER BY place)::INTEGER AS position,
       m.role, left(m.content, 8000) AS content, left(coalesce(m.reasoning, ''), 8000) AS reasoning,
       coalesce(m.created_at, '') AS created_at, coalesce(m.model, '') AS model,
       coalesce(m.is_error, false) AS is_error
FROM (
    SELECT save_id, unnest(messages) AS m, generate_subscripts(messages, 1) AS place FROM chat_saves
)
WHERE {IS_USABLE}
"""

NORMALIZED_ATTACHMENTS = """
SELECT save_id, row_number() OVER (PARTITION BY save_id ORDER BY place)::INTEGER AS position,
       [x FOR x IN [a.type, a.category, a.file_type, 'unknown'] IF x <> ''][1] AS type,
       [x FOR x IN [a.category, a.type, a.file_type, 'unknown'] IF x <> ''][1] AS category,
       [x FOR x IN [a.name, a.file_name, a.path, a.file_path, '未命名结果'] IF x <> ''][1] AS name,
       coalesce([x FOR x IN [a.path, a.file_path, a.name, a.file_name] IF x <> ''][1], '') AS path,
       coalesce(nullif(a.created_at, ''), a.file_created_at, '') AS created_at,
       coalesce(a.supplemented, false) AS supplemented
FROM (
    SELECT save_id, unnest(selected_results) AS a, generate_subscripts(selected_results, 1) AS place
    FROM chat_saves
)
WHERE a IS NOT NULL
"""

VALIDATED_REQUESTS = rf"""
SELECT request_id,
       CASE WHEN question = '' THEN 'question is required'
            WHEN model NOT IN ('helper-large', 'helper-quick') THEN 'unsupported model'
            ELSE 'ok' END AS status,
       question, model,
       CASE WHEN status = 'ok' THEN usable[greatest(len(usable) - 19, 1):] END AS history
FROM (
    SELECT request_id,
           regexp_replace(coalesce(question, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               AS question,
           coalesce(nullif(model, ''), 'helper-large') AS model,
           [struct_pack(role := m.role, content := left(m.content, 8000))
            FOR m IN coalesce(conversation_history, [])
            IF {IS_USABLE} AND m.is_error IS NOT TRUE] AS usable
    FROM chat_requests
)
"""

PACKED_FILE_CONTEXT = """
WITH attachments AS (
    SELECT request_id, unnest(selected_results) AS a,
           generate_subscripts(selected_results, 1)::INTEGER AS position
    FROM chat_requests
),
sections AS (
    SELECT request_id, position, file_path, left(body, 12000) AS section,
           coalesce(sum(length(section)) OVER (
               PARTITION BY request_id ORDER BY position
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0)::INTEGER AS chars_before
    FROM attachments
    JOIN attached_files ON file_path = coalesce(nullif(a.path, ''), nullif(a.name, ''))
)
SELECT request_id, position, file_path, chars_before,
       left(section, 60000 - chars_before) AS section_text, section_text <> section AS truncated
FROM sections
WHERE chars_before < 60000
"""

DOCUMENT_EXCERPTS = r"""
SELECT file_path, left(body, 12000) AS excerpt, length(body)::INTEGER AS chars,
       excerpt <> body AS truncated
FROM attached_files
WHERE regexp_matches(lower(file_path), '\.(md|txt|json|log|py|html|js)$')
"""
