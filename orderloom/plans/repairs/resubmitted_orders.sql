-- uses: clean_orders
WITH orders AS (
    SELECT customer_id, order_id, epoch_us(min(order_ts)) AS placed,
        list_sort(list(DISTINCT (sku, qty, unit_price, currency))) AS basket
    FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_id <> ''
    GROUP BY ALL
)
SELECT customer_id, order_id, lag(order_id) OVER repeats AS previous_order_id,
    (placed - lag(placed) OVER repeats) // 1000000 AS gap_seconds
FROM orders
WINDOW repeats AS (PARTITION BY customer_id, basket ORDER BY placed, order_id)
QUALIFY placed - lag(placed) OVER repeats <= 600000000
