-- uses: required_rate_window
-- uses: rate_staleness
-- uses: row_count_drift
WITH runs AS (
    SELECT * FROM refresh_runs WHERE run_at::DATE <= DATE '2026-08-30'
), checks AS (
    SELECT 'last_run' AS check_name, 'refresh' AS subject, DATE '2026-08-30' - max(run_at)::DATE AS observed,
        observed <= 1 AND arg_max(status, (run_at, id)) = 'success' AS passed
    FROM runs
    UNION ALL
    SELECT 'rates', currency, lag_days, lag_days <= 4
    FROM required_rate_window
    LEFT JOIN rate_staleness USING (currency)
    WHERE regexp_full_match(currency, '[A-Z]{3}')
    UNION ALL
    SELECT 'row_count', table_name, row_count, NOT suspicious
    FROM (VALUES ('fx_rates'), ('customer_spend_eur'), ('country_category_revenue')) AS rebuilt(table_name)
    LEFT JOIN (
        FROM row_count_drift WHERE run_id = (SELECT arg_max(id, (run_at, id)) FROM runs WHERE status = 'success')
    ) USING (table_name)
)
SELECT check_name, subject, observed::BIGINT AS observed, passed IS TRUE AS passed,
    bool_and(passed IS TRUE) OVER () AS healthy
FROM checks
