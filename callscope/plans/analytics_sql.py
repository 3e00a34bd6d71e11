"""Reference SQL for the dashboard jobs, in DuckDB's dialect.

Each constant states in plain SQL what the job of the same name returns over
tables registered as views under their own names.  The tests run both and
compare; times are bucketed through epoch seconds so the SQL does not depend on
the database's time zone.
"""

_LOG_KPIS = """
  SELECT count(*) AS total_inference_calls,
         sum(CASE WHEN status = 'SUCCESS' THEN latency_ms END) AS s,
         count(CASE WHEN status = 'SUCCESS' THEN latency_ms END) AS n,
         count(*) FILTER (WHERE status = 'ERROR') AS error_count,
         coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens_used,
         coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
         coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
  FROM inference_logs
"""

OVERVIEW_SQL = f"""
SELECT (SELECT count(*) FROM chat_threads) AS total_conversations,
       (SELECT count(*) FROM chat_messages) AS total_messages,
       total_inference_calls,
       coalesce(CASE WHEN n > 0 THEN (2 * s + n) // (2 * n) END, 0)::BIGINT AS avg_latency_ms,
       error_count,
       CASE WHEN total_inference_calls = 0 THEN 0.0
            ELSE ((20000 * error_count + total_inference_calls) // (2 * total_inference_calls)) / 100.0 END
         AS error_rate,
       total_tokens_used, total_input_tokens, total_output_tokens
FROM ({_LOG_KPIS}) k
"""

ENTITY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM chat_threads) AS total_conversations,
       (SELECT count(*) FROM chat_messages) AS total_messages,
       (SELECT count(*) FROM inference_logs) AS total_inference_calls
"""

AVG_SUCCESS_LATENCY_SQL = f"""
SELECT coalesce(CASE WHEN n > 0 THEN (2 * s + n) // (2 * n) END, 0)::BIGINT AS avg_latency_ms
FROM ({_LOG_KPIS}) k
"""

ERROR_RATE_SQL = """
SELECT total_calls, error_count, error_rate, error_rate > 5 AS above_threshold
FROM (
  SELECT total_calls, error_count,
         CASE WHEN total_calls = 0 THEN 0.0
              ELSE ((20000 * error_count + total_calls) // (2 * total_calls)) / 100.0 END AS error_rate
  FROM (SELECT count(*) AS total_calls, count(*) FILTER (WHERE status = 'ERROR') AS error_count
        FROM inference_logs) a
) b
"""

TOKEN_TOTALS_SQL = """
SELECT coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens_used,
       coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
FROM inference_logs
"""

PROVIDER_BREAKDOWN_SQL = """
SELECT provider, count,
       coalesce(CASE WHEN n > 0 THEN (2 * s + n) // (2 * n) END, 0)::BIGINT AS avg_latency_ms,
       row_number() OVER (ORDER BY count DESC, provider ASC)::INTEGER AS rank
FROM (SELECT provider, count(*) AS count, sum(latency_ms) AS s, count(latency_ms) AS n
      FROM inference_logs GROUP BY provider) g
"""

PROVIDER_SHARE_SQL = """
SELECT provider, count, ((200 * count + total) // (2 * total))::INTEGER AS percent
FROM (SELECT provider, count(*) AS count, sum(count(*)) OVER () AS total
      FROM inference_logs GROUP BY provider) g
"""

LATENCY_HISTOGRAM_SQL = """
SELECT bucket, count(*) AS count, ord::INTEGER AS ord
FROM (
  SELECT CASE WHEN latency_ms >= 5000 THEN '>5s' WHEN latency_ms >= 2000 THEN '2s-5s'
              WHEN latency_ms >= 1000 THEN '1s-2s' WHEN latency_ms >= 500 THEN '500ms-1s'
              ELSE '<500ms' END AS bucket,
         CASE WHEN latency_ms >= 5000 THEN 5 WHEN latency_ms >= 2000 THEN 4
              WHEN latency_ms >= 1000 THEN 3 WHEN latency_ms >= 500 THEN 2 ELSE 1 END AS ord
  FROM inference_logs WHERE status = 'SUCCESS' AND latency_ms IS NOT NULL
) b
GROUP BY bucket, ord
"""

HOURLY_TIMESERIES_SQL = """
SELECT make_timestamp(CAST(floor(epoch(requested_at) / 3600) * 3600 * 1000000 AS BIGINT)) AS hour,
       count(*) AS count,
       CASE WHEN count(CASE WHEN status = 'SUCCESS' THEN latency_ms END) > 0 THEN
         ((2 * sum(CASE WHEN status = 'SUCCESS' THEN latency_ms END)
           + count(CASE WHEN status = 'SUCCESS' THEN latency_ms END))
          // (2 * count(CASE WHEN status = 'SUCCESS' THEN latency_ms END)))::BIGINT END AS avg_latency_ms,
       count(*) FILTER (WHERE status = 'ERROR') AS error_count
FROM inference_logs
WHERE epoch(requested_at) >= epoch(TIMESTAMPTZ '2025-03-30 00:00:00+00')
GROUP BY 1
"""

RECENT_LOGS_SQL = """
SELECT row_number() OVER (ORDER BY requested_at DESC, id ASC)::INTEGER AS rank,
       id, provider, model, status, latency_ms, input_tokens, output_tokens, requested_at, error_code
FROM inference_logs
ORDER BY requested_at DESC, id ASC
LIMIT 20
"""

PAGE_INFO_SQL = """
SELECT count(*) AS total, 1 AS page, 50 AS "limit", ((count(*) + 49) // 50)::BIGINT AS pages
FROM inference_logs
"""

LOGS_PAGE_SQL = """
SELECT (pos - 50)::INTEGER AS rank, id, conversation_id, request_id, provider, model, status, latency_ms,
       total_tokens, requested_at, error_message, conversation_title, conversation_status
FROM (
  SELECT row_number() OVER (ORDER BY l.requested_at DESC, l.id ASC) AS pos, l.*,
         t.title AS conversation_title, t.status AS conversation_status
  FROM inference_logs l LEFT JOIN chat_threads t ON t.id = l.conversation_id
) p
WHERE pos > 50 AND pos <= 100
"""

LOGS_WITH_CONVERSATION_SQL = """
SELECT l.id, l.conversation_id, l.status, t.title AS conversation_title, t.status AS conversation_status
FROM inference_logs l LEFT JOIN chat_threads t ON t.id = l.conversation_id
"""

DASHBOARD_REFRESH_SQL = OVERVIEW_SQL

CONVERSATION_LATENCY_PROFILE_SQL = """
SELECT t.id AS conversation_id,
       count(l.id) AS calls,
       count(l.id) FILTER (WHERE l.status = 'ERROR') AS error_calls,
       CASE WHEN count(l.latency_ms) FILTER (WHERE l.status = 'SUCCESS') > 0 THEN
         ((2 * sum(l.latency_ms) FILTER (WHERE l.status = 'SUCCESS')
           + count(l.latency_ms) FILTER (WHERE l.status = 'SUCCESS'))
          // (2 * count(l.latency_ms) FILTER (WHERE l.status = 'SUCCESS')))::BIGINT END AS avg_success_latency_ms,
       coalesce(sum(l.total_tokens), 0)::BIGINT AS total_tokens
FROM chat_threads t LEFT JOIN inference_logs l ON l.conversation_id = t.id
GROUP BY t.id
"""

SLOW_CALL_OUTLIERS_SQL = """
WITH ranked AS (
  SELECT id, provider, model, requested_at::DATE AS day, latency_ms,
         cume_dist() OVER (PARTITION BY provider, model, requested_at::DATE ORDER BY latency_ms) AS share
  FROM inference_logs WHERE latency_ms IS NOT NULL
), limits AS (
  SELECT provider, model, day, min(latency_ms) AS p99_ms FROM ranked WHERE share >= 0.99 GROUP BY ALL
)
SELECT id, provider, model, day, latency_ms, p99_ms FROM ranked JOIN limits USING (provider, model, day) WHERE latency_ms > p99_ms
"""

PEAK_PARALLEL_CALLS_SQL = """
WITH calls AS (
  SELECT provider, requested_at AS b, responded_at AS e FROM inference_logs WHERE responded_at > requested_at
), days AS (
  SELECT provider, b, e, unnest(generate_series(date_trunc('day', b), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d FROM calls
), starts AS (
  SELECT DISTINCT provider, d, greatest(b, d) AS moment FROM days
), counted AS (
  SELECT s.provider, s.d, s.moment, count(*) AS n FROM starts s JOIN days c ON c.provider = s.provider AND c.d = s.d AND c.b <= s.moment AND c.e > s.moment GROUP BY ALL
)
SELECT provider, d::DATE AS day, max(n) AS peak, arg_max(moment, n::HUGEINT * 10000000000000000 - epoch_us(moment)) AS peak_at FROM counted GROUP BY provider, d
"""
