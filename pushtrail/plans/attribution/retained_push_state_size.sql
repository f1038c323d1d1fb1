-- Pushes retained per repository and hour.  The most at one moment are reached at an arrival or as the hour starts.
WITH p AS (
    SELECT seq, repo.name AS repo, arrival_ts AS t FROM pushes WHERE repo.name IS NOT NULL
),
hours AS (
    SELECT DISTINCT repo, unnest([date_trunc('hour', t), date_trunc('hour', t + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND)]) AS hour
    FROM p
),
moments AS (
    SELECT repo, hour, hour AS moment FROM hours
    UNION SELECT repo, date_trunc('hour', t), t FROM p
),
counted AS (
    SELECT m.repo, m.hour, m.moment, count(p.seq) AS n
    FROM moments m LEFT JOIN p ON p.repo = m.repo AND p.t <= m.moment AND m.moment < p.t + INTERVAL 1 HOUR
    GROUP BY ALL
),
sizes AS (
    SELECT h.repo, h.hour, count(*) AS retained
    FROM hours h JOIN p ON p.repo = h.repo AND p.t < h.hour + INTERVAL 1 HOUR AND p.t + INTERVAL 1 HOUR > h.hour
    GROUP BY ALL
)
SELECT repo, hour, any_value(retained)::BIGINT AS retained, max(n)::BIGINT AS peak
FROM sizes JOIN counted USING (repo, hour) GROUP BY repo, hour
