SELECT order_id, sku, customer_id, order_ts, qty, unit_price, currency,
    count(*) OVER (PARTITION BY order_id, sku) AS group_rows
FROM orders_raw
WHERE order_id IS NOT NULL AND sku IS NOT NULL
QUALIFY group_rows > 1
