WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ' ')] AS f
    FROM access_log
),
requests AS (
    SELECT seq, f[1] AS ip, if(f[2] = '-', f[3], f[2]) AS user_id,
        try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts, f[6] AS method, f[7] AS url
    FROM split
    WHERE strftime(ts, '%d/%m/%Y:%H:%M:%S') = f[4] AND f[7] <> ''
)
SELECT * FROM requests
