-- The push fields attribution needs, copied unchanged.
SELECT seq, arrival_ts, repo.name AS repo, payload.push_id AS push_id,
       CASE WHEN payload.commits IS NULL THEN []::VARCHAR[]
            ELSE list_transform(payload.commits, lambda x: x.sha) END AS shas,
       payload.size AS commit_size, created_at
FROM pushes
