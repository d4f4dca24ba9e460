-- uses: bookings
WITH RECURSIVE links AS (
    SELECT DISTINCT x.performer_id AS a, y.performer_id AS b
    FROM bookings x JOIN bookings y USING (event_id)
), reached AS (
    SELECT performer_id AS node, performer_id AS root FROM performer
    WHERE performer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, root FROM reached JOIN links ON a = node
)
SELECT node AS performer_id, min(root) AS circuit_id,
       count(*) OVER (PARTITION BY min(root)) AS circuit_size
FROM reached GROUP BY node
