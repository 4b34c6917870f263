SELECT (row_number() OVER dearest_first)::INTEGER AS position, order_id, sku, product_name, unit_price, qty
FROM (SELECT *, try_cast(trim(unit_price) AS DOUBLE) AS price FROM orders_raw)
WHERE regexp_full_match(unit_price, ' *[+-]?\d+(\.\d+)? *') AND price > 10000
WINDOW dearest_first AS (ORDER BY price DESC, order_id, sku, product_name, unit_price, qty)
QUALIFY position <= 20
