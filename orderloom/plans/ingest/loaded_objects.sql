-- The JSON objects of all loaded fetches, numbered within their fetch.
-- uses: fetch_outcomes
SELECT source_id, fetched_at, item,
    row_number() OVER (PARTITION BY source_id, fetched_at ORDER BY page_no, place) AS row_no
FROM (
    SELECT source_id, fetched_at, page_no, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT source_id, fetched_at, page_no, try(json_extract(body, '$[*]')) AS items
        FROM (SELECT DISTINCT * FROM order_pages)
        JOIN fetch_outcomes USING (source_id, fetched_at)
        WHERE outcome = 'loaded' AND page_no BETWEEN 0 AND stop_page
    )
)
