-- SHAs that pushes list and no commit record has, with the first push that lists each.
WITH listed AS (
    SELECT repo.name AS repo, seq, payload.push_id AS push_id, created_at, unnest(payload.commits).sha AS sha
    FROM pushes
    WHERE repo.name IS NOT NULL
)
SELECT sha, repo, push_id, created_at AS pushed_at, 'https://api.codehost.example/repos/' || repo || '/commits/' || sha AS url
FROM listed
WHERE sha IS NOT NULL AND sha NOT IN (SELECT sha FROM commits WHERE sha IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY seq) = 1
