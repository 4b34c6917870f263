-- uses: timely_sales
-- uses: converted(lines=timely_sales, rates=fx_rates)
SELECT date_trunc('hour', order_ts) AS hour_start, country, count(*) AS lines, sum(eur)::DECIMAL(25, 2) AS revenue_eur
FROM converted
GROUP BY ALL
