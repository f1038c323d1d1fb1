-- Routed records their decoder rejects, with the reason.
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
)
SELECT seq, routing_key, route, reason, body FROM cls WHERE status = 'rejected'
