-- uses: loaded_objects
SELECT entry.key AS key_name,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
         WHEN entry.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(entry.type)
         ELSE 'number'
    END AS json_type,
    count(*) AS objects,
    count(DISTINCT source_id) AS sources,
    min(fetched_at) AS first_seen,
    count(*) FILTER (NOT list_contains(first_keys, entry.key)) AS not_in_first_row,
    key_name IN (SELECT name FROM pragma_table_info('orders_raw')) AS declared
FROM (
    SELECT source_id, fetched_at, entry
    FROM loaded_objects, json_each(item) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY source_id, fetched_at, row_no, entry.key)
)
JOIN (SELECT source_id, fetched_at, json_keys(item) AS first_keys FROM loaded_objects WHERE row_no = 1)
    USING (source_id, fetched_at)
GROUP BY key_name, json_type
