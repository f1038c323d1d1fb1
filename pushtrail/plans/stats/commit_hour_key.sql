-- Each commit row keyed by the UTC hour of its committer date.
SELECT seq, strftime(timezone('UTC', commit.committer.date), '%Y-%m-%d %H') AS hour FROM commits
