-- uses: typed(rows=orders_raw)
SELECT * EXCLUDE (shape, typed_qty, typed_time, typed_price, typed_date, typed_total, line)
FROM typed
WHERE reason IS NOT NULL
