-- uses: eur_lines
WITH days AS (
    SELECT country, order_ts::DATE AS day, sum(eur) AS amount
    FROM eur_lines
    WHERE status = 'completed' AND category IN ('Books', 'Electronics')
    GROUP BY ALL
), summed AS (
    SELECT *,
        sum(amount) OVER (PARTITION BY country ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS seven_days,
        sum(amount) OVER (PARTITION BY country ORDER BY day) AS so_far
    FROM days
)
SELECT country, day, amount::DECIMAL(25, 2) AS day_eur, seven_days::DECIMAL(25, 2) AS week_eur,
    so_far::DECIMAL(25, 2) AS running_eur,
    day IS NOT DISTINCT FROM min(day) FILTER (so_far > 40000) OVER (PARTITION BY country) AS crossed
FROM summed
