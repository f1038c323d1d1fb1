-- Each dated commit row as one commit plus its own files summed by extension.
WITH c AS (
    SELECT seq, strftime(timezone('UTC', commit.committer.date), '%Y-%m-%d %H') AS date, files
    FROM commits
    WHERE commit.committer.date IS NOT NULL
),
f AS (SELECT seq, unnest(files) AS f FROM c),
e AS (
    SELECT seq,
           coalesce(nullif(regexp_extract(f.filename, '\.([0-9a-z]+)$', 1), ''), 'unknown') AS name,
           sum(f.additions)::BIGINT AS additions,
           sum(f.deletions)::BIGINT AS deletions,
           sum(CASE WHEN f.status = 'added' THEN 1 ELSE 0 END)::BIGINT AS added,
           sum(CASE WHEN f.status = 'removed' THEN 1 ELSE 0 END)::BIGINT AS removed,
           sum(CASE WHEN f.status = 'modified' THEN 1 ELSE 0 END)::BIGINT AS modified
    FROM f
    GROUP BY 1, 2
)
SELECT c.seq, c.date, 1::BIGINT AS totalCommits,
       list_filter(
           list({'name': e.name, 'additions': e.additions, 'deletions': e.deletions,
                 'added': e.added, 'removed': e.removed, 'modified': e.modified} ORDER BY e.name),
           lambda x: x.name IS NOT NULL) AS filesEdited
FROM c LEFT JOIN e ON e.seq = c.seq
GROUP BY c.seq, c.date
