-- uses: raw_values
SELECT (cid + 1)::INTEGER AS position, name AS column_name, 'string' AS data_type,
    count(raw_values.column_name) - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM pragma_table_info('orders_raw')
LEFT JOIN raw_values ON name = raw_values.column_name
GROUP BY cid, name
