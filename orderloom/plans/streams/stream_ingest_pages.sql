-- uses: fetch_outcomes
SELECT source_id, count(*) AS fetches,
    count(*) FILTER (outcome = 'loaded') AS complete_fetches,
    max(fetched_at) FILTER (outcome = 'loaded') AS published_at,
    arg_max(rows_read, fetched_at) FILTER (outcome = 'loaded') AS published_rows
FROM fetch_outcomes
GROUP BY source_id
