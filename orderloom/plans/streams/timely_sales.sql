-- The distinct valid sales of the feed that arrived within 48 hours.
-- uses: typed(rows=order_feed)
SELECT DISTINCT line.*
FROM typed
WHERE reason IS NULL AND status = 'completed' AND epoch_us(received_at) <= epoch_us(typed_time + INTERVAL 48 HOURS)
