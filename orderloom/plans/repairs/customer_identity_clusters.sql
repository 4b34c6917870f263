-- uses: addressed_lines
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, address FROM addressed_lines WHERE customer_id IS NOT NULL
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM uses
    UNION
    SELECT reached.customer_id, there.customer_id
    FROM reached
    JOIN uses AS here ON here.customer_id = other
    JOIN uses AS there ON there.address = here.address
), members AS (
    SELECT customer_id, min(other) AS cluster_id FROM reached GROUP BY customer_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_size,
        (sum(eur) FILTER (status = 'completed'))::DECIMAL(25, 2) AS cluster_spend_eur
    FROM members
    JOIN addressed_lines USING (customer_id)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
