SELECT order_id, sku, customer_id, order_ts, qty, unit_price, currency,
    count(*) AS copies,
    count(DISTINCT whole_row) AS full_row_variants
FROM orders_raw AS whole_row
GROUP BY ALL
HAVING copies > 1
