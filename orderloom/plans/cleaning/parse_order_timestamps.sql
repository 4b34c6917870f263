-- uses: typed(rows=orders_raw)
SELECT order_ts AS raw_ts, shape, typed_time AS parsed_ts, count(*) AS n_rows FROM typed GROUP BY ALL
