-- uses: clean_orders
WITH items AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS orders
    FROM (SELECT DISTINCT order_id, sku FROM clean_orders WHERE status = 'completed' AND order_id <> '' AND sku <> '')
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a
JOIN items AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders
HAVING pair_orders >= 3
