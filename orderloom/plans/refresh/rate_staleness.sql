WITH usable AS (
    SELECT currency, rate_date, rate_date - lag(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS gap
    FROM fx_rates
    WHERE rate_to_eur > 0 AND rate_date <= DATE '2026-08-30'
)
SELECT currency,
    max(rate_date) AS last_rate_date,
    (DATE '2026-08-30' - max(rate_date))::INTEGER AS lag_days,
    max(gap)::INTEGER AS longest_gap_days,
    coalesce(lag_days > 4, true) AS stale
FROM (SELECT DISTINCT currency FROM fx_rates)
LEFT JOIN usable USING (currency)
GROUP BY currency
