-- Every cell of the raw orders.
SELECT column_name, value FROM orders_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
