-- uses: cleaned(rows=orders_raw)
SELECT * FROM cleaned
