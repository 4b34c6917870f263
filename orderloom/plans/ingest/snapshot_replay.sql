SELECT *, count(*) AS copies FROM orders_raw GROUP BY ALL
