-- The valid lines that are in force in the feed.
-- uses: feed_in_force
SELECT line.* FROM feed_in_force WHERE reason IS NULL
