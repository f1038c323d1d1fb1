-- Every file entry with its extension, line counts and status flags.
WITH f AS (SELECT seq, unnest(files) AS f, generate_subscripts(files, 1) - 1 AS pos FROM commits)
SELECT seq, pos::INTEGER AS pos,
       coalesce(nullif(regexp_extract(f.filename, '\.([0-9a-z]+)$', 1), ''), 'unknown') AS extension,
       f.additions::BIGINT AS additions, f.deletions::BIGINT AS deletions,
       (CASE WHEN f.status = 'added' THEN 1 ELSE 0 END)::BIGINT AS added,
       (CASE WHEN f.status = 'removed' THEN 1 ELSE 0 END)::BIGINT AS removed,
       (CASE WHEN f.status = 'modified' THEN 1 ELSE 0 END)::BIGINT AS modified
FROM f
