-- uses: typed(rows=orders_raw)
SELECT coalesce(status = 'test', true) AS bad_status,
    coalesce(typed_qty <= 0, true) AS bad_qty,
    coalesce(typed_price <= 0, true) AS bad_price,
    coalesce(typed_price = 999999, false) AS sentinel_price,
    typed_time IS NULL AS bad_time,
    count(*) AS raw_rows,
    count(DISTINCT line) AS distinct_lines
FROM typed
GROUP BY ALL
