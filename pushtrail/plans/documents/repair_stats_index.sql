-- Hours whose latest index document is missing or differs from the commits.
WITH latest AS (
    SELECT strftime(timezone('UTC', date), '%Y-%m-%d %H') AS date, commitStats.totalCommits AS total,
           list_sort(commitStats.filesEdited) AS files
    FROM stats_index
    QUALIFY row_number() OVER (PARTITION BY strftime(timezone('UTC', date), '%Y-%m-%d %H') ORDER BY indexed_at DESC, commitStats.totalCommits DESC) = 1
)
SELECT h.date, CASE WHEN l.date IS NULL THEN 'missing' ELSE 'stale' END AS status, h.totalCommits, h.filesEdited
FROM {{hourly_commit_stats}} h LEFT JOIN latest l ON l.date = h.date
WHERE NOT coalesce(l.total = h.totalCommits AND l.files = list_sort(h.filesEdited), false)
