WITH pages AS (
    SELECT DISTINCT source_id, fetched_at, page_no, page_size, http_status,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                 THEN json_array_length(body)::BIGINT
            END
        END AS objects
    FROM order_pages
), slots AS (
    SELECT source_id, fetched_at, unnest(range(count(*) + 1))::INTEGER AS page_no
    FROM pages
    GROUP BY source_id, fetched_at
), stops AS (
    SELECT source_id, fetched_at, page_no AS stop_page,
        CASE WHEN page_size IS NULL THEN 'missing_page'
             WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
             WHEN objects IS NULL THEN 'bad_body'
             WHEN objects = 0 OR objects < page_size THEN 'end'
        END AS why
    FROM slots
    LEFT JOIN pages USING (source_id, fetched_at, page_no)
    WHERE why IS NOT NULL
    QUALIFY page_no = min(page_no) OVER (PARTITION BY source_id, fetched_at)
), counted AS (
    SELECT source_id, fetched_at, why, stop_page,
        coalesce(sum(objects) FILTER (page_no BETWEEN 0 AND stop_page - (why <> 'end')::INTEGER), 0)::BIGINT
            AS rows_read,
        count(*) FILTER (page_no > stop_page) AS unread_pages
    FROM stops
    JOIN pages USING (source_id, fetched_at)
    GROUP BY ALL
)
SELECT source_id, fetched_at, if(why <> 'end', why, if(rows_read > 0, 'loaded', 'empty')) AS outcome,
    stop_page, rows_read, unread_pages
FROM counted
