"""Reference SQL (DuckDB dialect) for the session store jobs."""

_SESSIONS = """
WITH m AS (SELECT DISTINCT * FROM chat_turns),
s AS (SELECT session_id, count(*)::INTEGER AS message_count, min(sent_at) AS created_at, max(sent_at) AS updated_at
      FROM m GROUP BY session_id)
"""

RECENT_SESSIONS = _SESSIONS + """
SELECT session_id, updated_at, message_count FROM s ORDER BY updated_at DESC, session_id LIMIT 100
"""

EXPIRE_SESSIONS = _SESSIONS + """
SELECT count(*) FILTER (WHERE updated_at < TIMESTAMP '2020-12-02 00:00:00') AS removed_sessions,
       count(*) FILTER (WHERE updated_at >= TIMESTAMP '2020-12-02 00:00:00') AS remaining_sessions FROM s
"""

DELETE_SESSIONS = _SESSIONS + "SELECT session_id FROM s WHERE NOT starts_with(session_id, 'f')"

LOAD_SESSIONS = """
WITH m AS (SELECT DISTINCT * FROM chat_turns)
SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY turn) - 1)::INTEGER AS position,
       msg_type AS type, content, sent_at AS timestamp
FROM m WHERE starts_with(session_id, '0')
"""

PAIR_TURNS = """
WITH m AS (SELECT DISTINCT * FROM chat_turns WHERE msg_type <> 'system'),
p AS (SELECT session_id, content, row_number() OVER (PARTITION BY session_id ORDER BY turn) - 1 AS pos FROM m)
SELECT q.session_id, (q.pos // 2)::INTEGER AS pair_index, q.content AS question, a.content AS answer
FROM p q JOIN p a ON q.session_id = a.session_id AND a.pos = q.pos + 1
WHERE q.pos % 2 = 0
"""

FINAL_ANSWER = """
WITH m AS (SELECT DISTINCT * FROM chat_turns),
s AS (SELECT DISTINCT session_id FROM m),
a AS (SELECT session_id, arg_max(content, turn) AS answer FROM m
      WHERE msg_type = 'ai' AND content IS NOT NULL AND NOT starts_with(content, 'Tool execution results:')
      GROUP BY session_id)
SELECT s.session_id,
       coalesce(a.answer, 'I was unable to process your query. Please try rephrasing your question.') AS answer
FROM s LEFT JOIN a ON s.session_id = a.session_id
"""
