-- Per repository and hour of committer date: commits, file entries and line sums.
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
, per_commit AS (
    SELECT c.repo, strftime(timezone('UTC', c.cdate), '%Y-%m-%d %H') AS hour, len(c.files) AS nfiles,
           (SELECT sum(x.additions) FROM unnest(c.files) AS t(x)) AS a,
           (SELECT sum(x.deletions) FROM unnest(c.files) AS t(x)) AS d
    FROM c WHERE c.cdate IS NOT NULL
)
SELECT repo, hour, count(*)::BIGINT AS commits, sum(nfiles)::BIGINT AS files,
       sum(a)::BIGINT AS additions, sum(d)::BIGINT AS deletions
FROM per_commit GROUP BY repo, hour
