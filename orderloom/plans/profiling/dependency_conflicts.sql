SELECT * FROM (
    SELECT 'order_customer' AS rule, order_id AS key_value, count(DISTINCT customer_id) AS distinct_values
    FROM orders_raw
    GROUP BY ALL
    UNION ALL
    SELECT 'sku_name', sku, count(DISTINCT product_name) FROM orders_raw GROUP BY ALL
)
WHERE distinct_values > 1
