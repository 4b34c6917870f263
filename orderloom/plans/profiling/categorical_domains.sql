-- uses: raw_values
SELECT column_name, value, count(*) AS n_rows
FROM raw_values
WHERE column_name IN ('currency', 'category', 'status', 'channel', 'country')
GROUP BY ALL
