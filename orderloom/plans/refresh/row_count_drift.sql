SELECT *, if(previous_count > 0, row_count / previous_count, NULL) AS ratio,
    row_count = 0 OR coalesce(ratio < 0.5, false) AS suspicious
FROM (
    SELECT run_id, table_name, run_at, max(noted.row_count) AS row_count,
        lag(max(noted.row_count)) OVER (PARTITION BY table_name ORDER BY run_at, run_id) AS previous_count
    FROM run_row_counts AS noted
    JOIN refresh_runs ON id = run_id
    WHERE status = 'success' AND noted.row_count IS NOT NULL
    GROUP BY run_id, table_name, run_at
)
