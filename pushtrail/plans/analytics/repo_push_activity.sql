-- Per repository and UTC day of creation: first-delivery pushes, declared commits, distinct pushers.
WITH firstp AS (
    SELECT * FROM pushes WHERE payload.push_id IS NOT NULL AND repo.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload.push_id ORDER BY seq) = 1
)
SELECT repo.name AS repo, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*)::BIGINT AS pushes,
       sum(payload.size)::BIGINT AS commits_declared, count(DISTINCT actor.id)::BIGINT AS actors
FROM firstp GROUP BY 1, 2
