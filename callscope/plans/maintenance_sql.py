"""Reference SQL for the maintenance jobs, in DuckDB's dialect."""

COST_ESTIMATES_SQL = """
SELECT l.id, l.provider, l.model,
       CASE WHEN p.provider IS NOT NULL AND (l.input_tokens IS NOT NULL OR l.output_tokens IS NOT NULL)
            THEN ((2 * (coalesce(l.input_tokens, 0)::BIGINT * p.input_usd_micro_per_1k
                        + coalesce(l.output_tokens, 0)::BIGINT * p.output_usd_micro_per_1k) + 1000) // 2000)::BIGINT
       END AS cost_usd_micro
FROM inference_logs l
LEFT JOIN (SELECT DISTINCT * FROM model_prices) p ON p.provider = l.provider AND p.model = l.model
"""

ARCHIVE_OLD_LOGS_SQL = """
SELECT id, CAST(to_timestamp(floor(epoch(requested_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS requested_date
FROM inference_logs
WHERE epoch(requested_at) < epoch(TIMESTAMPTZ '2025-01-31 00:00:00+00')
"""

ORPHAN_AUDIT_SQL = """
WITH keyed AS (
  SELECT 'chat_messages' AS table_name, conversation_id FROM chat_messages
  UNION ALL SELECT 'inference_logs', conversation_id FROM inference_logs
  UNION ALL SELECT 'chat_turns', conversation_id FROM chat_turns
  UNION ALL SELECT 'llm_calls', conversation_id FROM llm_calls
)
SELECT table_name, count(*) AS rows,
       count(*) FILTER (WHERE t.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN t.id IS NULL THEN k.conversation_id END) AS distinct_orphan_ids
FROM keyed k LEFT JOIN chat_threads t ON t.id = k.conversation_id
GROUP BY table_name
"""

HOURLY_ROLLUPS_SQL = """
SELECT make_timestamp(CAST(floor(epoch(requested_at) / 3600) * 3600 * 1000000 AS BIGINT)) AS hour,
       count(*) AS calls,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_calls,
       coalesce(sum(latency_ms) FILTER (WHERE status = 'SUCCESS'), 0)::BIGINT AS success_latency_sum,
       count(latency_ms) FILTER (WHERE status = 'SUCCESS') AS success_latency_n,
       count(*) FILTER (WHERE status = 'ERROR') AS error_calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
FROM inference_logs
GROUP BY 1
"""

DAILY_MODEL_USAGE_SQL = """
SELECT day, provider, model,
       count(*) AS calls,
       count(*) FILTER (WHERE status = 'ERROR') AS error_calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
       count(cost) AS priced_calls,
       coalesce(sum(cost), 0)::BIGINT AS cost_usd_micro
FROM (
  SELECT CAST(to_timestamp(floor(epoch(l.requested_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
         l.provider, l.model, l.status, l.input_tokens, l.output_tokens, l.total_tokens,
         CASE WHEN p.provider IS NOT NULL AND (l.input_tokens IS NOT NULL OR l.output_tokens IS NOT NULL)
              THEN (2 * (coalesce(l.input_tokens, 0)::BIGINT * p.input_usd_micro_per_1k
                         + coalesce(l.output_tokens, 0)::BIGINT * p.output_usd_micro_per_1k) + 1000) // 2000
         END AS cost
  FROM inference_logs l
  LEFT JOIN (SELECT DISTINCT * FROM model_prices) p ON p.provider = l.provider AND p.model = l.model
) c
GROUP BY day, provider, model
"""
