-- The store after upserting computed hourly stats: computed hours replaced whole, others kept (updated_at left out).
WITH c AS (
    SELECT strftime(timezone('UTC', commit.committer.date), '%Y-%m-%d %H') AS date, files
    FROM commits WHERE commit.committer.date IS NOT NULL
),
totals AS (SELECT date, count(*) AS total FROM c GROUP BY date),
f AS (SELECT date, unnest(files) AS f FROM c),
e AS (
    SELECT date,
           coalesce(nullif(regexp_extract(f.filename, '\.([0-9a-z]+)$', 1), ''), 'unknown') AS name,
           sum(f.additions)::BIGINT AS additions, sum(f.deletions)::BIGINT AS deletions,
           sum(CASE WHEN f.status = 'added' THEN 1 ELSE 0 END)::BIGINT AS added,
           sum(CASE WHEN f.status = 'removed' THEN 1 ELSE 0 END)::BIGINT AS removed,
           sum(CASE WHEN f.status = 'modified' THEN 1 ELSE 0 END)::BIGINT AS modified
    FROM f GROUP BY 1, 2
),
hourly AS (
    SELECT t.date, t.total::BIGINT AS totalCommits,
           list_filter(list({'name': e.name, 'additions': e.additions, 'deletions': e.deletions,
                             'added': e.added, 'removed': e.removed, 'modified': e.modified} ORDER BY e.name),
                       lambda x: x.name IS NOT NULL) AS filesEdited
    FROM totals t LEFT JOIN e ON e.date = t.date GROUP BY t.date, t.total
)
SELECT date AS doc_id, date, {'totalCommits': totalCommits, 'filesEdited': filesEdited} AS commitStats FROM hourly
UNION ALL
SELECT doc_id, date, commitStats FROM stats_store WHERE doc_id NOT IN (SELECT date FROM hourly)
