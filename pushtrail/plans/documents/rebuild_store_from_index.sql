-- One store document per indexed hour, from that hour's latest snapshot.
SELECT strftime(timezone('UTC', date), '%Y-%m-%d %H') AS doc_id, strftime(timezone('UTC', date), '%Y-%m-%d %H') AS date,
       commitStats.totalCommits AS totalCommits, list_sort(commitStats.filesEdited) AS filesEdited
FROM stats_index
QUALIFY row_number() OVER (PARTITION BY date ORDER BY indexed_at DESC, commitStats.totalCommits DESC) = 1
