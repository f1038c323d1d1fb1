-- Failed writes with their next action: retry while under five attempts, else log; drop and log as triaged.
WITH t AS (
    SELECT *, CASE WHEN causes IS NULL THEN 'log' WHEN len(causes) = 0 THEN 'ok'
                   WHEN list_contains(causes, 'rejected_execution') THEN 'retry'
                   WHEN list_contains(causes, 'parse_exception') THEN 'drop' ELSE 'log' END AS outcome
    FROM write_results
)
SELECT seq, index_name, doc_key, attempt, causes, detail,
       CASE WHEN outcome = 'retry' AND attempt >= 5 THEN 'log' ELSE outcome END AS action
FROM t WHERE outcome <> 'ok'
