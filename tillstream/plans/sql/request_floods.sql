WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ' ')] AS f
    FROM access_log
),
requests AS (
    SELECT seq, f[1] AS ip, f[2] AS user_id, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts,
        f[6] AS method, f[7] AS url
    FROM split
    WHERE strftime(ts, '%d/%m/%Y:%H:%M:%S') = f[4] AND f[7] <> ''
),
loads AS (
    SELECT ip, ts, count(*) OVER (
            PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING
        ) AS in_minute
    FROM requests
)
SELECT ip, first(ts ORDER BY in_minute DESC, ts) AS peak_start, max(in_minute) AS peak_requests,
    count(*) AS requests
FROM loads
GROUP BY ip
HAVING peak_requests > 30
