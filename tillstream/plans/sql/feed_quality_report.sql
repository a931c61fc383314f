WITH records(feed, numbers, texts, ts) AS (
    SELECT 'user_behavior', [user_id, item_id, category_id], [behavior], ts
    FROM user_behavior
    UNION ALL SELECT 'logins', [user_id], [ip, event_type], ts
    FROM logins
    UNION ALL SELECT 'ad_clicks', [user_id, ad_id], [province, city], ts
    FROM ad_clicks
    UNION ALL SELECT 'marketing_events', [], [user_id, behavior, channel], ts
    FROM marketing_events
    UNION ALL SELECT 'order_events', [order_id], [event_type, tx_id], ts
    FROM order_events
    UNION ALL SELECT 'receipts', [], [tx_id, pay_channel], ts
    FROM receipts
),
feeds(feed) AS (
    VALUES ('user_behavior'), ('logins'), ('ad_clicks'), ('marketing_events'), ('order_events'),
        ('receipts')
)
SELECT feed, count(texts) AS row_count,
    count(texts) FILTER (
        ts IS NULL OR list_count(numbers) < len(numbers) OR list_count(texts) < len(texts)
    ) AS null_rows,
    count(*) FILTER (list_contains([trim(x, ' ') FOR x IN texts], '')) AS blank_rows,
    row_count - count(DISTINCT (numbers, texts, ts)) FILTER (texts IS NOT NULL) AS repeated_rows,
    make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts
FROM feeds
LEFT JOIN records USING (feed)
GROUP BY feed
