-- uses: eur_lines
SELECT cohort_month, date_diff('month', cohort_month, order_ts)::INTEGER AS month_offset,
    count(DISTINCT customer_id) AS customers,
    customers / max(customers) OVER (PARTITION BY cohort_month) AS retention,
    sum(eur)::DECIMAL(25, 2) AS revenue_eur
FROM (
    SELECT *, date_trunc('month', min(order_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM eur_lines
    WHERE status = 'completed' AND customer_id IS NOT NULL
)
GROUP BY cohort_month, month_offset
