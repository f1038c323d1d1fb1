-- Stored documents with the hour text turned into the instant the hour starts (UTC).
SELECT doc_id,
       try_strptime(date || ' +0000', '%Y-%m-%d %H %z') AS date_ts,
       commitStats.totalCommits AS totalCommits,
       commitStats.filesEdited AS filesEdited
FROM stats_store
