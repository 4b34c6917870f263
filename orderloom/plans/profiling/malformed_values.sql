-- uses: raw_values
SELECT column_name, value, count(*) AS n_rows
FROM raw_values
WHERE NOT CASE column_name
    WHEN 'qty' THEN regexp_full_match(value, '-?\d+')
    WHEN 'unit_price' THEN regexp_full_match(value, '-?\d+(\.\d+)?')
    WHEN 'order_ts' THEN regexp_matches(value, '^\d{4}-\d\d-\d\dT')
    WHEN 'fx_reference_date' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
    WHEN 'customer_id' THEN regexp_full_match(value, '\d+')
END
GROUP BY ALL
