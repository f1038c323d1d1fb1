-- Writes per index, UTC day and outcome.
WITH t AS (
    SELECT *, CASE WHEN causes IS NULL THEN 'log' WHEN len(causes) = 0 THEN 'ok'
                   WHEN list_contains(causes, 'rejected_execution') THEN 'retry'
                   WHEN list_contains(causes, 'parse_exception') THEN 'drop' ELSE 'log' END AS outcome
    FROM write_results
)
SELECT index_name, CAST(timezone('UTC', written_at) AS DATE) AS day, outcome, count(*)::BIGINT AS writes
FROM t GROUP BY 1, 2, 3
