-- Hour by hour: latest index snapshot against the store document.
WITH i AS (
    SELECT strftime(timezone('UTC', date), '%Y-%m-%d %H') AS hour, commitStats.totalCommits AS total,
           list_sort(commitStats.filesEdited) AS files
    FROM stats_index
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY indexed_at DESC, commitStats.totalCommits DESC) = 1
),
s AS (SELECT doc_id AS hour, commitStats.totalCommits AS total, list_sort(commitStats.filesEdited) AS files FROM stats_store)
SELECT coalesce(i.hour, s.hour) AS hour,
       CASE WHEN s.hour IS NULL THEN 'index_only' WHEN i.hour IS NULL THEN 'store_only'
            WHEN i.total IS NOT DISTINCT FROM s.total AND i.files IS NOT DISTINCT FROM s.files THEN 'match'
            ELSE 'differs' END AS status,
       i.total AS index_total, s.total AS store_total
FROM i FULL OUTER JOIN s ON i.hour = s.hour
