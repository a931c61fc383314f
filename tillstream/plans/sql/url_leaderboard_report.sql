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
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts)
            + unnest(generate_series(1, 120)) * INTERVAL 5 SECOND AS window_end
    FROM requests
),
leaders AS (
    SELECT window_end, url, count(*) AS view_count,
        row_number() OVER (
            PARTITION BY window_end ORDER BY count(*) DESC, url
        )::INT AS rank
    FROM windowed
    GROUP BY window_end, url
    QUALIFY rank <= 5
)
SELECT window_end,
    '时间:' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg(
        'No.' || rank || ':URL=' || url || '访问量:' || view_count || chr(10), '' ORDER BY rank
    )
    || repeat('=', 38) AS report
FROM leaders
GROUP BY window_end
