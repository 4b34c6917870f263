-- uses: eur_lines
-- uses: merge_order_feed
-- uses: converted(lines=merge_order_feed, rates=fx_rates)
SELECT order_ts::DATE AS day, country,
    count(*) FILTER (origin IS NULL) AS old_lines,
    count(*) FILTER (origin IS NOT NULL) AS new_lines,
    (sum(eur) FILTER (origin IS NULL))::DECIMAL(25, 2) AS old_revenue_eur,
    (sum(eur) FILTER (origin IS NOT NULL))::DECIMAL(25, 2) AS new_revenue_eur
FROM (FROM eur_lines UNION ALL BY NAME FROM converted)
WHERE status = 'completed'
GROUP BY ALL
HAVING old_lines <> new_lines OR old_revenue_eur IS DISTINCT FROM new_revenue_eur
