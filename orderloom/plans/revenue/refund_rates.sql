-- uses: eur_lines
SELECT date_trunc('month', order_ts)::DATE AS month, category, channel,
    count(*) AS lines,
    count(*) FILTER (status = 'refunded') AS refunded_lines,
    refunded_lines / lines AS refund_share,
    (sum(eur) FILTER (status = 'completed'))::DECIMAL(25, 2) AS completed_eur,
    (sum(eur) FILTER (status = 'refunded'))::DECIMAL(25, 2) AS refunded_eur
FROM eur_lines
WHERE status IN ('completed', 'refunded')
GROUP BY 1, category, channel
