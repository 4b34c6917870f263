-- The raw orders with padding, case, decimal commas and near-miss date layouts put right.
SELECT * REPLACE (
    lower(trim(status, e' \t\r\n')) AS status,
    upper(trim(currency, e' \t\r\n')) AS currency,
    upper(trim(country, e' \t\r\n')) AS country,
    CASE lower(trim(category, e' \t\r\n'))
        WHEN 'books' THEN 'Books'
        WHEN 'electronics' THEN 'Electronics'
        ELSE category
    END AS category,
    regexp_replace(trim(unit_price, e' \t\r\n'), '^(\d+),(\d\d?)$', '\1.\2') AS unit_price,
    regexp_replace(trim(order_ts, e' \t\r\n'), '^(\d{4}-\d\d-\d\d) ', '\1T') AS order_ts,
    regexp_replace(trim(fx_reference_date, e' \t\r\n'), '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1') AS fx_reference_date
)
FROM orders_raw
