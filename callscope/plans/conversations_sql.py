"""Reference SQL for the conversation jobs, in DuckDB's dialect."""

# First row per request id: earliest sent_at, then the smallest message.
_FIRST_TURNS = """
  SELECT request_id, conversation_id, message, sent_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sent_at, message, conversation_id) AS rn
    FROM chat_turns) x WHERE rn = 1
"""

# UTF-16 length: code points plus one more for each one outside the basic plane.
_UTF16 = "(length(message) + length(regexp_replace(message, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

_ADMITTED = f"""
  SELECT t.request_id, t.conversation_id, t.message, t.sent_at,
         CASE WHEN {_UTF16} < 1 OR {_UTF16} > 10000 THEN 'invalid'
              WHEN th.id IS NULL THEN 'not_found'
              WHEN th.status = 'CANCELLED' THEN 'cancelled'
              ELSE 'accepted' END AS outcome
  FROM ({_FIRST_TURNS}) t LEFT JOIN chat_threads th ON th.id = t.conversation_id
"""

READ_TABLE_SQL = """
SELECT id, title, provider, model, status, created_at, updated_at FROM chat_threads
WHERE id IN (SELECT conversation_id FROM thread_actions)
"""

MESSAGE_COUNTS_SQL = """
SELECT t.id AS conversation_id, count(m.id) AS message_count
FROM chat_threads t LEFT JOIN chat_messages m ON m.conversation_id = t.id
GROUP BY t.id
"""

FIRST_MESSAGES_SQL = """
SELECT conversation_id, id AS message_id, role, content, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, id) AS rn FROM chat_messages
) x WHERE rn = 1
"""

LIST_CONVERSATIONS_SQL = """
SELECT row_number() OVER (ORDER BY t.updated_at DESC, t.id ASC)::INTEGER AS rank,
       t.id, t.title, t.provider, t.model, t.status, t.created_at, t.updated_at,
       coalesce(c.n, 0) AS message_count, f.role AS first_message_role, f.content AS first_message_content
FROM chat_threads t
LEFT JOIN (SELECT conversation_id, count(*) AS n FROM chat_messages GROUP BY 1) c ON c.conversation_id = t.id
LEFT JOIN (
  SELECT conversation_id, role, content FROM (
    SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, id) AS rn FROM chat_messages
  ) x WHERE rn = 1
) f ON f.conversation_id = t.id
"""

CONVERSATION_TRANSCRIPTS_SQL = """
SELECT t.id, t.title, t.provider, t.model, t.status,
       coalesce((SELECT list({'id': m.id, 'role': m.role, 'content': m.content, 'created_at': m.created_at}
                             ORDER BY m.created_at, m.id)
                 FROM chat_messages m WHERE m.conversation_id = t.id), []) AS messages
FROM chat_threads t
WHERE t.id IN (SELECT conversation_id FROM thread_actions)
"""

ADMIT_CHAT_TURNS_SQL = f"SELECT request_id, conversation_id, outcome FROM ({_ADMITTED}) a"

CONTEXT_WINDOWS_SQL = f"""
WITH acc AS (SELECT * FROM ({_ADMITTED}) a WHERE outcome = 'accepted'),
earlier AS (
  SELECT a.request_id, m.role, m.content, m.created_at, m.id,
         row_number() OVER (PARTITION BY a.request_id ORDER BY m.created_at, m.id) AS rn
  FROM acc a JOIN chat_messages m ON m.conversation_id = a.conversation_id AND m.created_at < a.sent_at
)
SELECT a.request_id, a.conversation_id,
       list_append(coalesce((SELECT list({{'role': e.role, 'content': e.content}} ORDER BY e.created_at, e.id)
                             FROM earlier e WHERE e.request_id = a.request_id AND e.rn <= 20), []),
                   {{'role': 'user', 'content': a.message}}) AS history
FROM acc a
"""

CREATE_CONVERSATIONS_SQL = """
SELECT request_key,
       CASE WHEN ok THEN 'created' ELSE 'invalid' END AS outcome,
       provider,
       CASE WHEN ok THEN coalesce(nullif(model, ''),
            CASE provider WHEN 'ANTHROPIC' THEN 'claude-sonnet-4-20250514' WHEN 'OPENAI' THEN 'gpt-4o-mini'
                          ELSE 'gemini-1.5-flash' END) END AS model,
       CASE WHEN ok THEN title END AS title,
       CASE WHEN ok THEN 'ACTIVE' END AS status,
       CASE WHEN ok THEN requested_at END AS created_at,
       CASE WHEN ok THEN requested_at END AS updated_at
FROM (SELECT *, provider IN ('ANTHROPIC', 'OPENAI', 'GEMINI') AS ok FROM thread_requests) r
"""

CANCEL_CONVERSATIONS_SQL = """
SELECT t.id, CASE WHEN c.at IS NOT NULL THEN 'CANCELLED' ELSE t.status END AS status,
       coalesce(c.at, t.updated_at) AS updated_at
FROM chat_threads t
LEFT JOIN (SELECT conversation_id, max(requested_at) AS at FROM thread_actions WHERE action = 'cancel' GROUP BY 1) c
  ON c.conversation_id = t.id
"""

DELETE_CONVERSATIONS_SQL = """
WITH d AS (SELECT id FROM chat_threads WHERE id IN (SELECT conversation_id FROM thread_actions WHERE action = 'delete'))
SELECT 'chat_threads' AS table_name, count(*) FILTER (WHERE id NOT IN (SELECT id FROM d)) AS rows_kept,
       count(*) FILTER (WHERE id IN (SELECT id FROM d)) AS rows_removed FROM chat_threads
UNION ALL
SELECT 'chat_messages', count(*) FILTER (WHERE conversation_id NOT IN (SELECT id FROM d)),
       count(*) FILTER (WHERE conversation_id IN (SELECT id FROM d)) FROM chat_messages
UNION ALL
SELECT 'inference_logs', count(*) FILTER (WHERE conversation_id NOT IN (SELECT id FROM d)),
       count(*) FILTER (WHERE conversation_id IN (SELECT id FROM d)) FROM inference_logs
"""

APPLY_THREAD_ACTIONS_SQL = """
WITH a AS (
  SELECT x.*, t.id IS NOT NULL AS known,
         min(CASE WHEN x.action = 'delete' THEN (x.requested_at, x.action_id) END)
           OVER (PARTITION BY x.conversation_id) AS first_delete
  FROM thread_actions x LEFT JOIN chat_threads t ON t.id = x.conversation_id
)
SELECT action_id, conversation_id, action,
       CASE WHEN NOT known THEN 'not_found'
            WHEN first_delete IS NOT NULL AND (requested_at, action_id) > first_delete THEN 'not_found'
            WHEN action = 'delete' THEN 'deleted'
            WHEN action = 'cancel' THEN 'cancelled'
            ELSE 'not_found' END AS outcome
FROM a
"""
