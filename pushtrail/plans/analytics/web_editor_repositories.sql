-- Every repository with its web-editor commits, ranked by their share.
WITH c AS (
    SELECT commit.committer.date AS cdate,
           CASE WHEN strpos(url, 'repos/') > 0
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) <> ''
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) <> ''
                THEN split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) || '/'
                     || split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) END AS repo,
           coalesce(commit.committer.name = 'WebEditor'
                    AND commit.committer.email = 'noreply@codehost.example', false) AS is_web
    FROM commits
),
r AS (
    SELECT repo, count(*)::BIGINT AS commits, count(*) FILTER (WHERE is_web)::BIGINT AS web,
           min(cdate) FILTER (WHERE is_web) AS first_web, max(cdate) FILTER (WHERE is_web) AS last_web
    FROM c WHERE repo IS NOT NULL GROUP BY repo
)
SELECT rank() OVER (ORDER BY web / commits DESC)::BIGINT AS rank, repo, commits, web,
       (web / commits)::DOUBLE AS share, first_web, last_web
FROM r
