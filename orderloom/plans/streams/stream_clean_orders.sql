-- uses: cleaned(rows=order_feed)
SELECT * FROM cleaned
