-- uses: typed(rows=order_feed)
WITH sales AS (
    SELECT channel, ceil((epoch_us(received_at) - epoch_us(typed_time)) / 3600000000)::BIGINT AS hours_late
    FROM typed
    WHERE reason IS NULL AND status = 'completed'
)
SELECT channel, within_hours, count(*) FILTER (hours_late <= within_hours) AS arrived_rows,
    count(*) FILTER (hours_late > within_hours) AS late_rows, late_rows / count(*) AS late_share
FROM (SELECT *, unnest([1, 6, 24, 48, 168, 720]) AS within_hours FROM sales)
GROUP BY channel, within_hours
