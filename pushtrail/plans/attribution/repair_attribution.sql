-- Commits without a SHA match that some push of their repository lists, with the first such push.
WITH listed AS (
    SELECT repo.name AS repo, seq, payload.push_id AS push_id, created_at,
           unnest(list_distinct(list_transform(payload.commits, lambda x: x.sha))) AS sha
    FROM pushes
    WHERE repo.name IS NOT NULL
),
firsts AS (
    SELECT repo, sha, min(seq) AS push_seq, arg_min(push_id, seq) AS push_id, arg_min(created_at, seq) AS push_date
    FROM listed GROUP BY repo, sha
)
SELECT e.seq, e.sha, e.repo, e.match_rule AS old_rule, f.push_id, f.push_date,
       CASE WHEN f.push_seq > e.seq THEN 'push_later' ELSE 'push_expired' END AS cause
FROM {{enrich_commits}} e JOIN firsts f ON f.repo = e.repo AND f.sha = e.sha
WHERE e.match_rule <> 'sha'
