-- Per normalised committer email: volume, reach, web use and active period.
WITH c AS (
    SELECT seq, sha, arrival_ts, commit.committer.date AS cdate, commit.committer.name AS cname,
           commit.committer.email AS cemail, files,
           CASE WHEN strpos(url, 'repos/') > 0
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) <> ''
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) <> ''
                THEN split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) || '/'
                     || split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) END AS repo,
           coalesce(commit.committer.name = 'WebEditor'
                    AND commit.committer.email = 'noreply@codehost.example', false) AS is_web,
           lower(regexp_replace(commit.committer.email, '^\s+|\s+$', '', 'g')) AS email
    FROM commits
),
f AS (
    SELECT seq, repo, cdate, u.f.additions AS additions, u.f.deletions AS deletions,
           coalesce(nullif(regexp_extract(u.f.filename, '\.([0-9a-z]+)$', 1), ''), 'unknown') AS extension,
           (u.f.status = 'added')::INT AS added_i, (u.f.status = 'removed')::INT AS removed_i,
           (u.f.status = 'modified')::INT AS modified_i
    FROM (SELECT seq, repo, cdate, unnest(files) AS f FROM c) u
)
SELECT email, count(*)::BIGINT AS commits, count(DISTINCT sha)::BIGINT AS distinct_shas,
       count(DISTINCT repo)::BIGINT AS repos, count(*) FILTER (WHERE is_web)::BIGINT AS web_commits,
       min(cdate) AS first_date, max(cdate) AS last_date
FROM c WHERE email IS NOT NULL GROUP BY email
