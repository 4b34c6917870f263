-- uses: typed(rows=orders_raw)
UNPIVOT (
    SELECT count(*) AS "rows",
        count(*) - count(order_id) AS null_order_id,
        count(*) - count(customer_id) AS null_customer_id,
        count(*) - count(qty) AS null_qty,
        count(*) - count(unit_price) AS null_price,
        count(*) - count(currency) AS null_currency,
        count(*) - count(order_ts) AS null_order_ts,
        count(*) - count(fx_reference_date) AS null_fx_date,
        count(*) - count(category) AS null_category,
        count(*) FILTER (regexp_full_match(qty, '-?\d+') AND try_cast(qty AS DOUBLE) <= 0) AS nonpositive_qty,
        count(*) FILTER (
            regexp_full_match(unit_price, '-?\d+(\.\d+)?') AND try_cast(unit_price AS DOUBLE) <= 0
        ) AS nonpositive_price,
        count(*) FILTER (unit_price = '999999') AS sentinel_price,
        count(*) FILTER (
            shape = 'iso' AND order_ts NOT LIKE '0000%' AND typed_date > try_cast(order_ts[:10] AS DATE)
        ) AS fx_after_order,
        (SELECT count(*) FILTER (n > 1) FROM (SELECT count(*) AS n FROM orders_raw GROUP BY order_id, sku))
            AS duplicate_key_groups
    FROM typed
) ON COLUMNS(*) INTO NAME check_name VALUE n
