-- The rows of {rows} with each value that cleaning changes beside its text, and the first rule they fail.
WITH shaped AS (
    SELECT *,
        CASE WHEN regexp_matches(order_ts, '^\d{4}-\d\d-\d\dT') THEN 'iso'
             WHEN regexp_full_match(order_ts, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN 'day_first'
             WHEN regexp_full_match(order_ts, '\d+') THEN 'epoch'
             ELSE 'other'
        END AS shape,
        regexp_extract(
            order_ts,
            '^(.{10}T(?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?$',
            ['minute', 'rest']
        ) AS iso
    FROM {rows}
), parsed AS (
    SELECT * EXCLUDE (iso),
        CASE shape
            WHEN 'iso' THEN try_cast(iso.minute || coalesce(nullif(iso.rest, ''), ':00') AS TIMESTAMP)
            WHEN 'day_first' THEN try_strptime(order_ts, '%d/%m/%Y %H:%M')
            WHEN 'epoch' THEN try(make_timestamp(try_cast(order_ts AS BIGINT) * 1000000))
        END AS any_time,
        if(regexp_full_match(qty, ' *[+-]?\d+ *'), try_cast(trim(qty) AS INTEGER), NULL) AS typed_qty,
        if(regexp_full_match(unit_price, ' *[+-]?\d+(\.\d+)? *'), try_cast(trim(unit_price) AS DECIMAL(38, 4)), NULL)
            AS any_price,
        if(regexp_full_match(fx_reference_date, '\d{4}-\d\d-\d\d'), try_cast(fx_reference_date AS DATE), NULL)
            AS any_date
    FROM shaped
), limited AS (
    SELECT * EXCLUDE (any_time, any_price, any_date),
        if(year(any_time) BETWEEN 1 AND 9999, any_time, NULL) AS typed_time,
        try_cast(any_price AS DECIMAL(18, 4)) AS typed_price,
        if(year(any_date) >= 1, any_date, NULL) AS typed_date,
        try_cast(typed_qty * typed_price::DECIMAL(28, 4) AS DECIMAL(20, 4)) AS typed_total
    FROM parsed
)
SELECT *,
    CASE WHEN status IS NULL OR status = 'test' THEN 'status'
         WHEN typed_qty IS NULL OR typed_qty <= 0 THEN 'qty'
         WHEN typed_price IS NULL OR typed_price <= 0 THEN 'price'
         WHEN typed_price = 999999 THEN 'sentinel'
         WHEN typed_time IS NULL THEN 'timestamp'
         WHEN typed_total IS NULL THEN 'total'
    END AS reason,
    struct_pack(
        order_id, customer_id := nullif(customer_id, ''), customer_email, order_ts := typed_time, status, channel, sku,
        product_name, category := coalesce(category, 'Unknown'), qty := typed_qty, unit_price := typed_price, currency,
        country, fx_reference_date := typed_date, line_total := typed_total
    ) AS line
FROM limited
