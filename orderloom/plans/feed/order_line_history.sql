-- uses: typed(rows=order_feed)
WITH states AS (
    SELECT order_id, sku, received_at, feed_id, line.customer_id, status, line.qty, line.unit_price
    FROM typed
    WHERE order_id <> '' AND sku <> ''
), changes AS (
    SELECT * FROM states
    QUALIFY (customer_id, status, qty, unit_price) IS DISTINCT FROM
        lag((customer_id, status, qty, unit_price)) OVER (PARTITION BY order_id, sku ORDER BY received_at, feed_id)
)
SELECT order_id, sku, (row_number() OVER history)::INTEGER AS version, customer_id, status, qty, unit_price,
    received_at AS valid_from, lead(received_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY order_id, sku ORDER BY received_at, feed_id)
