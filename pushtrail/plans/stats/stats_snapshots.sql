-- Per five-minute arrival window and touched hour: the hour's stats over rows arriving before the window end.
WITH c AS (
    SELECT seq, arrival_ts, strftime(timezone('UTC', commit.committer.date), '%Y-%m-%d %H') AS date, files
    FROM commits WHERE commit.committer.date IS NOT NULL
),
fe AS (
    SELECT seq, arrival_ts, date,
           coalesce(nullif(regexp_extract(u.f.filename, '\.([0-9a-z]+)$', 1), ''), 'unknown') AS name,
           u.f.additions AS additions, u.f.deletions AS deletions,
           (CASE WHEN u.f.status = 'added' THEN 1 ELSE 0 END) AS added, (CASE WHEN u.f.status = 'removed' THEN 1 ELSE 0 END) AS removed,
           (CASE WHEN u.f.status = 'modified' THEN 1 ELSE 0 END) AS modified
    FROM (SELECT seq, arrival_ts, date, unnest(files) AS f FROM c) u
)
, w AS (
    SELECT DISTINCT date,
           to_timestamp((floor(epoch_us(arrival_ts) / 300000000) + 1) * 300) AS window_end
    FROM c
),
tot AS (
    SELECT w.window_end, w.date, count(*)::BIGINT AS total FROM w JOIN c ON c.date = w.date AND c.arrival_ts < w.window_end
    GROUP BY 1, 2
),
ext AS (
    SELECT w.window_end, w.date, f.name, sum(f.additions)::BIGINT AS additions, sum(f.deletions)::BIGINT AS deletions,
           sum(f.added)::BIGINT AS added, sum(f.removed)::BIGINT AS removed, sum(f.modified)::BIGINT AS modified
    FROM w JOIN fe f ON f.date = w.date AND f.arrival_ts < w.window_end GROUP BY 1, 2, 3
)
SELECT t.window_end, t.date, t.total AS totalCommits,
       list_filter(list({'name': e.name, 'additions': e.additions, 'deletions': e.deletions,
                         'added': e.added, 'removed': e.removed, 'modified': e.modified} ORDER BY e.name),
                   lambda x: x.name IS NOT NULL) AS filesEdited
FROM tot t LEFT JOIN ext e ON e.window_end = t.window_end AND e.date = t.date
GROUP BY t.window_end, t.date, t.total
