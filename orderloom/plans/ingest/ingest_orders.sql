-- uses: loaded_rows
SELECT * FROM loaded_rows QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY source_id)
