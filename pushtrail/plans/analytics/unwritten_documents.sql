-- Documents whose latest write did not succeed.
WITH t AS (
    SELECT *, CASE WHEN causes IS NULL THEN 'log' WHEN len(causes) = 0 THEN 'ok'
                   WHEN list_contains(causes, 'rejected_execution') THEN 'retry'
                   WHEN list_contains(causes, 'parse_exception') THEN 'drop' ELSE 'log' END AS outcome
    FROM write_results
)
SELECT index_name, doc_key, max(seq) AS last_seq, arg_max(outcome, seq) AS outcome, count(*)::BIGINT AS attempts
FROM t GROUP BY index_name, doc_key HAVING arg_max(outcome, seq) <> 'ok'
