-- uses: typed(rows=order_feed)
SELECT batch_id,
    count(*) AS n_rows,
    count(*) FILTER (
        qty IS NOT NULL AND typed_qty IS NULL
        OR unit_price IS NOT NULL AND typed_price IS NULL
        OR fx_reference_date IS NOT NULL AND typed_date IS NULL
        OR shape <> 'other' AND typed_time IS NULL
    ) AS bad_rows,
    bad_rows = 0 AS accepted,
    if(bad_rows = 0, count(DISTINCT line) FILTER (reason IS NULL), NULL) AS clean_lines
FROM typed
GROUP BY batch_id
