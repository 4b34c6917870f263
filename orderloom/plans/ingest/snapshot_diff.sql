-- uses: loaded_rows
WITH contents AS (
    SELECT source_id, fetched_at, [*COLUMNS(* EXCLUDE (source_id, fetched_at, row_no))] AS content, count(*) AS copies
    FROM loaded_rows
    GROUP BY ALL
), fetches AS (
    SELECT source_id, fetched_at, lag(fetched_at) OVER history AS previous_fetched_at,
        (lag(sum(copies)) OVER history)::BIGINT AS rows_before, sum(copies)::BIGINT AS rows_after
    FROM contents
    GROUP BY source_id, fetched_at
    WINDOW history AS (PARTITION BY source_id ORDER BY fetched_at)
), compared AS (
    SELECT fetches.*, sum(least(later.copies, coalesce(earlier.copies, 0)))::BIGINT AS shared
    FROM fetches
    JOIN contents AS later USING (source_id, fetched_at)
    LEFT JOIN contents AS earlier
        ON earlier.source_id = fetches.source_id AND earlier.fetched_at = previous_fetched_at
        AND earlier.content IS NOT DISTINCT FROM later.content
    WHERE previous_fetched_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (shared), rows_after - shared AS added_rows, rows_before - shared AS removed_rows,
    2 * rows_after < rows_before AS suspicious
FROM compared
