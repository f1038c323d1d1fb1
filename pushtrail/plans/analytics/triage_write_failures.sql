-- Each write result's outcome from its cause chain.
SELECT seq, doc_key,
       CASE WHEN causes IS NULL THEN 'log' WHEN len(causes) = 0 THEN 'ok'
            WHEN list_contains(causes, 'rejected_execution') THEN 'retry'
            WHEN list_contains(causes, 'parse_exception') THEN 'drop' ELSE 'log' END AS outcome
FROM write_results
