-- Web-editor commits that no visible push lists, with the stand-in push -1.
WITH c AS (
    SELECT seq, sha, arrival_ts, commit.committer.date AS cdate,
           CASE WHEN strpos(url, 'repos/') > 0
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) <> ''
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) <> ''
                THEN split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) || '/'
                     || split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) END AS repo,
           coalesce(commit.committer.name = 'WebEditor'
                    AND commit.committer.email = 'noreply@codehost.example', false) AS is_web
    FROM commits
),
p AS (
    SELECT seq, arrival_ts, repo.name AS repo, payload.push_id AS push_id, payload.size AS size,
           payload.commits AS pcommits, created_at
    FROM pushes
),
vis AS (
    SELECT c.seq AS cseq, c.sha AS csha, c.cdate, p.*
    FROM c JOIN p ON p.repo = c.repo AND p.seq < c.seq AND c.arrival_ts < p.arrival_ts + INTERVAL 1 HOUR
),
by_sha AS (
    SELECT cseq, min(seq) AS push_seq FROM vis
    WHERE list_contains(list_transform(pcommits, lambda x: x.sha), csha)
    GROUP BY cseq
),
by_large AS (
    SELECT cseq, min(seq) AS push_seq FROM vis
    WHERE size > 20 AND cdate < created_at
    GROUP BY cseq
),
enriched AS (
    SELECT c.seq, c.sha, c.repo, c.cdate,
           CASE WHEN s.push_seq IS NOT NULL THEN 'sha' WHEN c.is_web THEN 'web'
                WHEN l.push_seq IS NOT NULL THEN 'large_push' ELSE 'none' END AS match_rule,
           CASE WHEN s.push_seq IS NOT NULL THEN ps.push_id WHEN c.is_web THEN -1
                WHEN l.push_seq IS NOT NULL THEN pl.push_id END::BIGINT AS push_id,
           CASE WHEN s.push_seq IS NOT NULL THEN ps.created_at WHEN c.is_web THEN c.cdate
                WHEN l.push_seq IS NOT NULL THEN pl.created_at END AS push_date,
           CASE WHEN s.push_seq IS NOT NULL THEN false WHEN c.is_web THEN true
                WHEN l.push_seq IS NOT NULL THEN false END AS pushed_from_web
    FROM c
    LEFT JOIN by_sha s ON s.cseq = c.seq LEFT JOIN p ps ON ps.seq = s.push_seq
    LEFT JOIN by_large l ON l.cseq = c.seq LEFT JOIN p pl ON pl.seq = l.push_seq
)
SELECT c.seq, (-1)::BIGINT AS push_id, c.cdate AS push_date, true AS pushed_from_web
FROM c WHERE c.is_web AND c.seq NOT IN (SELECT cseq FROM by_sha)
