-- owner/name: the two parts after the first 'repos/' of the URL, both non-empty.
WITH p AS (
    SELECT seq, CASE WHEN strpos(url, 'repos/') > 0 THEN substr(url, strpos(url, 'repos/') + 6) END AS rest
    FROM commits
)
SELECT seq,
       CASE WHEN split_part(rest, '/', 1) <> '' AND split_part(rest, '/', 2) <> ''
            THEN split_part(rest, '/', 1) || '/' || split_part(rest, '/', 2) END AS repo
FROM p
