-- uses: live_lines
-- uses: converted(lines=live_lines, rates=fx_rates)
SELECT customer_id, count(*) AS lines, sum(eur)::DECIMAL(25, 2) AS total_spend_eur
FROM converted
WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY ALL
