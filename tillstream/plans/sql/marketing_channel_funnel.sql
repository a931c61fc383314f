WITH tracked AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM marketing_events
    WHERE user_id <> '00000000-0000-0000-0000-000000000000'
        AND behavior IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL
),
click AS (
    SELECT *, min(ts) FILTER (behavior = 'Click')
            OVER (PARTITION BY user_id) AS click_ts
    FROM tracked
),
download AS (
    SELECT *, min(ts) FILTER (behavior = 'Download' AND ts >= click_ts)
            OVER (PARTITION BY user_id) AS download_ts
    FROM click
),
installation AS (
    SELECT *, min(ts) FILTER (behavior = 'Install' AND ts >= download_ts)
            OVER (PARTITION BY user_id) AS installation_ts
    FROM download
),
removal AS (
    SELECT *, min(ts) FILTER (behavior = 'Unistall' AND ts >= installation_ts)
            OVER (PARTITION BY user_id) AS removal_ts
    FROM installation
),
users AS (
    FROM removal
    WHERE behavior = 'Click'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, channel) = 1
)
SELECT channel, count(*) AS clicked, count(download_ts) AS downloaded,
    count(installation_ts) AS installed, count(removal_ts) AS uninstalled,
    installed / clicked AS install_rate
FROM users
GROUP BY channel
