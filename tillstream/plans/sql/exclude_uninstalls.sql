SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
FROM marketing_events
WHERE behavior <> 'Unistall'
