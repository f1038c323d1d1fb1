-- Attribution over the commits and pushes decoded from the feed (the job's returned rows).
WITH r AS (
    SELECT seq, arrival_ts, routing_key, body,
           CASE WHEN routing_key = 'ent.commits.insert' THEN 'commit'
                WHEN routing_key IN ('evt.commitcomment.insert', 'evt.create.insert', 'evt.delete.insert',
                    'evt.deployment.insert', 'evt.deploymentstatus.insert', 'evt.fork.insert', 'evt.gollum.insert',
                    'evt.issuecomment.insert', 'evt.issues.insert', 'evt.member.insert', 'evt.membership.insert',
                    'evt.public.insert', 'evt.pullrequest.insert', 'evt.pullrequestreviewcomment.insert',
                    'evt.push.insert', 'evt.release.insert', 'evt.repository.insert', 'evt.teamadd.insert',
                    'evt.watch.insert')
                THEN split_part(routing_key, '.', 2)
                ELSE 'unrouted' END AS route,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
    FROM feed_records
),
t AS (
    SELECT *,
           body IS NULL OR regexp_full_match(body, '\s*') AS blank,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object
    FROM r
),
chk AS (
    SELECT *,
        CASE route
        WHEN 'commit' THEN
            coalesce(json_type(j, '$.sha') = 'VARCHAR' AND json_type(j, '$.url') = 'VARCHAR'
                AND json_type(j, '$.commit.committer.name') = 'VARCHAR'
                AND json_type(j, '$.commit.committer.email') = 'VARCHAR'
                AND json_type(j, '$.commit.committer.date') = 'VARCHAR'
                AND regexp_full_match(j ->> '$.commit.committer.date',
                        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                AND try_cast(j ->> '$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL
                AND json_type(j, '$.files') = 'ARRAY'
                AND coalesce(list_bool_and(list_transform(CAST(j -> '$.files' AS JSON[]), lambda e:
                        coalesce(json_type(e, '$.additions') IN ('BIGINT', 'UBIGINT'), false)
                        AND coalesce(json_type(e, '$.deletions') IN ('BIGINT', 'UBIGINT'), false)
                        AND coalesce(json_type(e, '$.filename') IN ('VARCHAR', 'NULL'), true)
                        AND coalesce(json_type(e, '$.status') IN ('VARCHAR', 'NULL'), true))), true), false)
        WHEN 'push' THEN
            coalesce(json_type(j, '$.repo.name') = 'VARCHAR'
                AND json_type(j, '$.payload.push_id') IN ('BIGINT', 'UBIGINT')
                AND json_type(j, '$.payload.size') IN ('BIGINT', 'UBIGINT')
                AND json_type(j, '$.payload.commits') = 'ARRAY'
                AND coalesce(list_bool_and(list_transform(CAST(j -> '$.payload.commits' AS JSON[]), lambda e:
                        coalesce(json_type(e, '$.sha') = 'VARCHAR', false))), true)
                AND json_type(j, '$.created_at') = 'VARCHAR'
                AND regexp_full_match(j ->> '$.created_at',
                        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                AND try_cast(j ->> '$.created_at' AS TIMESTAMPTZ) IS NOT NULL, false)
        ELSE
            coalesce(json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.type') = 'VARCHAR'
                AND json_type(j, '$.created_at') = 'VARCHAR'
                AND regexp_full_match(j ->> '$.created_at',
                        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                AND try_cast(j ->> '$.created_at' AS TIMESTAMPTZ) IS NOT NULL, false)
        END AS valid
    FROM t
),
cls AS (
    SELECT seq, arrival_ts, routing_key, body, route, j,
           CASE WHEN route = 'unrouted' THEN NULL WHEN blank THEN 'empty' WHEN NOT is_object THEN 'malformed'
                WHEN NOT valid THEN 'invalid' END AS reason,
           CASE WHEN route = 'unrouted' THEN 'unrouted'
                WHEN blank OR NOT is_object OR NOT valid THEN 'rejected' ELSE 'decoded' END AS status
    FROM chk
),
dc AS (
    SELECT seq, arrival_ts, j ->> '$.sha' AS sha, j ->> '$.url' AS url,
           j ->> '$.commit.committer.name' AS cname, j ->> '$.commit.committer.email' AS cemail,
           CAST(j ->> '$.commit.committer.date' AS TIMESTAMPTZ) AS cdate,
           list_transform(CAST(j -> '$.files' AS JSON[]), lambda e: {'filename': e ->> '$.filename', 'status': e ->> '$.status',
                          'additions': CAST(e -> '$.additions' AS BIGINT), 'deletions': CAST(e -> '$.deletions' AS BIGINT)}) AS files
    FROM cls WHERE status = 'decoded' AND route = 'commit'
),
dp AS (
    SELECT seq, arrival_ts, j ->> '$.repo.name' AS repo, CAST(j -> '$.payload.push_id' AS BIGINT) AS push_id,
           CAST(j -> '$.payload.size' AS INTEGER) AS size,
           list_transform(CAST(j -> '$.payload.commits' AS JSON[]), lambda e: e ->> '$.sha') AS shas,
           CAST(j ->> '$.created_at' AS TIMESTAMPTZ) AS created_at
    FROM cls WHERE status = 'decoded' AND route = 'push'
),
c AS (
    SELECT seq, sha, arrival_ts, cdate,
           CASE WHEN strpos(url, 'repos/') > 0
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) <> ''
                 AND split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) <> ''
                THEN split_part(substr(url, strpos(url, 'repos/') + 6), '/', 1) || '/'
                     || split_part(substr(url, strpos(url, 'repos/') + 6), '/', 2) END AS repo,
           coalesce(cname = 'WebEditor' AND cemail = 'noreply@codehost.example', false) AS is_web
    FROM dc
),
vis AS (
    SELECT c.seq AS cseq, c.sha AS csha, c.cdate, p.*
    FROM c JOIN dp p ON p.repo = c.repo AND p.seq < c.seq AND c.arrival_ts < p.arrival_ts + INTERVAL 1 HOUR
),
by_sha AS (SELECT cseq, min(seq) AS push_seq FROM vis WHERE list_contains(shas, csha) GROUP BY cseq),
by_large AS (SELECT cseq, min(seq) AS push_seq FROM vis WHERE size > 20 AND cdate < created_at GROUP BY cseq)
SELECT c.seq, c.sha, c.repo,
       CASE WHEN s.push_seq IS NOT NULL THEN 'sha' WHEN c.is_web THEN 'web'
            WHEN l.push_seq IS NOT NULL THEN 'large_push' ELSE 'none' END AS match_rule,
       CASE WHEN s.push_seq IS NOT NULL THEN ps.push_id WHEN c.is_web THEN -1
            WHEN l.push_seq IS NOT NULL THEN pl.push_id END::BIGINT AS push_id,
       CASE WHEN s.push_seq IS NOT NULL THEN ps.created_at WHEN c.is_web THEN c.cdate
            WHEN l.push_seq IS NOT NULL THEN pl.created_at END AS push_date,
       CASE WHEN s.push_seq IS NOT NULL THEN false WHEN c.is_web THEN true
            WHEN l.push_seq IS NOT NULL THEN false END AS pushed_from_web
FROM c
LEFT JOIN by_sha s ON s.cseq = c.seq LEFT JOIN dp ps ON ps.seq = s.push_seq
LEFT JOIN by_large l ON l.cseq = c.seq LEFT JOIN dp pl ON pl.seq = l.push_seq
