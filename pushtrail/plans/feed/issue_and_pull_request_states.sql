-- The last event of each issue and pull request, repeated deliveries counted once.
WITH numbered AS (
    SELECT seq, route, event_id, repo_name AS repo, created_at, payload ->> '$.action' AS action,
           CASE WHEN route = 'issues' THEN payload -> '$.issue.number' ELSE payload -> '$.number' END AS n,
           coalesce(payload ->> '$.pull_request.merged' = 'true' AND json_type(payload, '$.pull_request.merged') = 'BOOLEAN', false) AS merged
    FROM {{decode_events}}
    WHERE route IN ('issues', 'pullrequest')
),
once AS (
    SELECT *, n::BIGINT AS number, CASE WHEN route = 'issues' THEN 'issue' ELSE 'pull_request' END AS kind
    FROM numbered
    WHERE repo IS NOT NULL AND json_type(n) IN ('BIGINT', 'UBIGINT') AND action IN ('opened', 'closed', 'reopened')
    QUALIFY row_number() OVER (PARTITION BY route, event_id ORDER BY seq) = 1
),
ranked AS (
    SELECT *, min(created_at) FILTER (action = 'opened') OVER (PARTITION BY repo, kind, number) AS opened_at,
           row_number() OVER (PARTITION BY repo, kind, number ORDER BY created_at DESC, seq DESC) AS nth
    FROM once
)
SELECT repo, kind, number,
       CASE WHEN action <> 'closed' THEN 'open' WHEN kind = 'pull_request' AND merged THEN 'merged' ELSE 'closed' END AS state,
       opened_at, CASE WHEN action = 'closed' THEN created_at END AS closed_at
FROM ranked WHERE nth = 1
