WITH yearly AS (
    SELECT performer_id, CAST(year(begin_date) AS INT) AS event_year, count(*) AS num_of_ticket
    FROM performer JOIN performance USING (performer_id) JOIN live_event USING (event_id)
    JOIN event_seller USING (event_id) JOIN ticket USING (event_seller_id)
    WHERE begin_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY event_year ORDER BY num_of_ticket DESC) AS year_rank
    FROM yearly
)
SELECT y.*, p.year_rank AS previous_rank,
       CAST(sum(y.num_of_ticket) OVER (PARTITION BY y.performer_id ORDER BY y.event_year) AS BIGINT)
           AS tickets_to_date
FROM ranked y
LEFT JOIN ranked p ON p.performer_id = y.performer_id AND p.event_year = y.event_year - 1
