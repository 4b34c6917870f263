-- The distinct valid lines of {rows}.
-- uses: typed(rows={rows})
SELECT DISTINCT line.* FROM typed WHERE reason IS NULL
