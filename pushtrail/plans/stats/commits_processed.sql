-- Every commit record counts, repeated deliveries and undated rows included.
SELECT count(*)::BIGINT AS total_commits_processed FROM commits
