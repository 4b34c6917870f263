-- uses: eur_lines
SELECT grouping(month, country, category, channel)::INTEGER AS rolled_up, month, country, category, channel,
    count(*) AS lines, count(DISTINCT customer_id) AS customers, sum(eur)::DECIMAL(25, 2) AS revenue_eur
FROM (SELECT *, date_trunc('month', order_ts)::DATE AS month FROM eur_lines WHERE status = 'completed')
GROUP BY CUBE (month, country, category, channel)
HAVING lines > 0
