-- uses: clean_orders
SELECT (SELECT count(*) FROM orders_raw) AS raw_rows,
    count(*) AS clean_rows,
    (SELECT count(*) FROM orders_raw) - count(*) AS dropped_rows,
    count(*) - count(customer_id) AS null_customer_rows,
    count(*) FILTER (status = 'refunded') AS refunded_rows,
    count(*) FILTER (category = 'Unknown') AS unknown_category_rows
FROM clean_orders
