-- One row per push row and raised flag.
WITH p AS (
    SELECT *, min(seq) OVER (PARTITION BY payload.push_id) AS first_seq FROM pushes
)
SELECT seq, flag FROM (
    SELECT seq, unnest([
        CASE WHEN repo.name IS NULL OR repo.name = '' THEN 'no_repo' END,
        CASE WHEN payload.commits IS NULL THEN 'no_commits' END,
        CASE WHEN payload.commits IS NOT NULL AND payload.size < len(payload.commits) THEN 'size_below_listed' END,
        CASE WHEN payload.size > 20 THEN 'truncated' END,
        CASE WHEN arrival_ts > created_at + INTERVAL 10 MINUTE THEN 'late' END,
        CASE WHEN payload.push_id IS NOT NULL AND seq > first_seq THEN 'redelivered' END
    ]) AS flag FROM p
) WHERE flag IS NOT NULL
