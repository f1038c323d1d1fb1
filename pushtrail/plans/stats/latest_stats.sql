-- Per hour, the snapshot with the greatest indexed_at, ties broken by the greater total.
SELECT date, indexed_at, commitStats.totalCommits AS totalCommits,
       list_sort(commitStats.filesEdited) AS filesEdited
FROM stats_index
QUALIFY row_number() OVER (PARTITION BY date ORDER BY indexed_at DESC, commitStats.totalCommits DESC) = 1
