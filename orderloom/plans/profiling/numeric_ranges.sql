SELECT count(*) AS n_rows,
    min(price) AS min_price, max(price) AS max_price,
    min(units) AS min_qty, max(units) AS max_qty
FROM (
    SELECT try_cast(unit_price AS DOUBLE) AS price, try_cast(qty AS DOUBLE) AS units
    FROM orders_raw
    WHERE regexp_full_match(unit_price, '-?\d+(\.\d+)?') AND regexp_full_match(qty, '-?\d+')
)
