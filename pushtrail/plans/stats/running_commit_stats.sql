-- After each dated commit row, its hour's stats over the rows with seq up to its own.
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
, tot AS (
    SELECT a.seq, a.date, count(*)::BIGINT AS total FROM c a JOIN c b ON b.date = a.date AND b.seq <= a.seq
    GROUP BY a.seq, a.date
),
ext AS (
    SELECT a.seq, f.name, sum(f.additions)::BIGINT AS additions, sum(f.deletions)::BIGINT AS deletions,
           sum(f.added)::BIGINT AS added, sum(f.removed)::BIGINT AS removed, sum(f.modified)::BIGINT AS modified
    FROM c a JOIN fe f ON f.date = a.date AND f.seq <= a.seq GROUP BY a.seq, f.name
)
SELECT t.seq, t.date, t.total AS totalCommits,
       list_filter(list({'name': e.name, 'additions': e.additions, 'deletions': e.deletions,
                         'added': e.added, 'removed': e.removed, 'modified': e.modified} ORDER BY e.name),
                   lambda x: x.name IS NOT NULL) AS filesEdited
FROM tot t LEFT JOIN ext e ON e.seq = t.seq GROUP BY t.seq, t.date, t.total
