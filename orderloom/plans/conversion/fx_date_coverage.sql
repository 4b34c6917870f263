-- uses: clean_orders
SELECT if(grouping(currency) = 1, 'all', 'currency') AS scope, currency,
    count(*) AS lines,
    min(fx_reference_date) AS first_date,
    max(fx_reference_date) AS last_date,
    count(DISTINCT fx_reference_date) AS distinct_dates,
    count(*) FILTER (fx_reference_date > DATE '2026-08-30') AS future_lines
FROM clean_orders
GROUP BY ROLLUP (currency)
