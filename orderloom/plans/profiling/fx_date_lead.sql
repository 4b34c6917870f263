-- uses: typed(rows=orders_raw)
SELECT shape,
    count(*) FILTER (days < 0) AS earlier_rows,
    count(*) FILTER (days = 0) AS same_day_rows,
    count(*) FILTER (days > 0) AS later_rows,
    min(days) AS min_lead_days,
    quantile_disc(days, 0.5) AS median_lead_days,
    max(days) AS max_lead_days
FROM (SELECT shape, (typed_date - typed_time::DATE)::INTEGER AS days FROM typed)
WHERE days IS NOT NULL
GROUP BY shape
