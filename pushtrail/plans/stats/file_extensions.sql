-- The extension of every file entry: lower-case alphanumeric text after the last dot, else 'unknown'.
WITH f AS (SELECT seq, unnest(files) AS f, generate_subscripts(files, 1) - 1 AS pos FROM commits)
SELECT seq, pos::INTEGER AS pos,
       coalesce(nullif(regexp_extract(f.filename, '\.([0-9a-z]+)$', 1), ''), 'unknown') AS extension
FROM f
