-- Stored documents merged with computed hourly stats: totals and per-name counters added.
WITH c AS (
    SELECT strftime(timezone('UTC', commit.committer.date), '%Y-%m-%d %H') AS date, files
    FROM commits WHERE commit.committer.date IS NOT NULL
),
f AS (SELECT date, unnest(files) AS f FROM c),
partial_totals AS (
    SELECT date, count(*)::BIGINT AS total FROM c GROUP BY date
    UNION ALL
    SELECT date, commitStats.totalCommits FROM stats_store
),
elems AS (
    SELECT date, coalesce(nullif(regexp_extract(f.filename, '\.([0-9a-z]+)$', 1), ''), 'unknown') AS name,
           f.additions AS additions, f.deletions AS deletions,
           (f.status = 'added')::INT AS added, (f.status = 'removed')::INT AS removed, (f.status = 'modified')::INT AS modified
    FROM f
    UNION ALL
    SELECT date, e.name, e.additions, e.deletions, e.added, e.removed, e.modified
    FROM (SELECT date, unnest(commitStats.filesEdited) AS e FROM stats_store)
),
e AS (
    SELECT date, name, sum(additions)::BIGINT AS additions, sum(deletions)::BIGINT AS deletions,
           sum(coalesce(added, 0))::BIGINT AS added, sum(coalesce(removed, 0))::BIGINT AS removed,
           sum(coalesce(modified, 0))::BIGINT AS modified
    FROM elems GROUP BY 1, 2
),
t AS (SELECT date, sum(total)::BIGINT AS total FROM partial_totals GROUP BY date)
SELECT t.date, t.total AS totalCommits,
       list_filter(list({'name': e.name, 'additions': e.additions, 'deletions': e.deletions,
                         'added': e.added, 'removed': e.removed, 'modified': e.modified} ORDER BY e.name),
                   lambda x: x.name IS NOT NULL) AS filesEdited
FROM t LEFT JOIN e ON e.date = t.date GROUP BY t.date, t.total
