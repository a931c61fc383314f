WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ',')] AS f
    FROM landing_lines
    WHERE feed = 'receipts'
),
numbers AS (
    SELECT *, [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS n
    FROM split
),
landed AS (
    SELECT seq, f[1] AS tx_id, f[2] AS pay_channel, make_timestamp(n[3] * 1000000) AS ts
    FROM numbers
    WHERE n[3] BETWEEN 0 AND 253402300799
)
SELECT * FROM landed
