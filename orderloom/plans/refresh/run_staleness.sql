WITH runs AS (
    SELECT make_timestamp(epoch_us(run_at))::DATE AS run_day, status = 'success' AS succeeded FROM refresh_runs
), days AS (
    SELECT unnest(generate_series(min(run_day), DATE '2026-08-30', INTERVAL 1 DAY))::DATE AS day FROM runs
)
SELECT day,
    count(*) FILTER (run_day = day) AS runs,
    count(*) FILTER (run_day = day AND succeeded) AS successes,
    min(day - run_day)::INTEGER AS days_since_run,
    (min(day - run_day) FILTER (succeeded))::INTEGER AS days_since_success,
    coalesce(days_since_success > 1, true) AS stale
FROM days
JOIN runs ON run_day <= day
GROUP BY day
