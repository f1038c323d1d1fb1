-- Pushes declaring more than 20 commits, with how many they list.
SELECT seq, payload.push_id AS push_id, repo.name AS repo, payload.size AS commit_size,
       coalesce(len(payload.commits), 0)::INTEGER AS listed
FROM pushes WHERE payload.size > 20
