-- The latest typed version of each line of the feed, valid or not.
-- uses: typed(rows=order_feed)
SELECT * FROM typed
WHERE order_id <> '' AND sku <> ''
QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY received_at DESC, feed_id DESC) = 1
