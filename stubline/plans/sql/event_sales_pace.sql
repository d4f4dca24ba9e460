WITH sales AS (
    SELECT event_id, begin_date - CAST(issued_at AS DATE) AS days_before
    FROM ticket JOIN event_seller USING (event_seller_id) JOIN live_event USING (event_id)
    WHERE issued_at IS NOT NULL AND begin_date IS NOT NULL),
editions AS (
    SELECT event_id,
           (SELECT p.event_id FROM live_event p
            WHERE lower(rtrim(p.event_name, ' ')) = lower(rtrim(e.event_name, ' '))
              AND p.begin_date < e.begin_date
            ORDER BY p.begin_date DESC, p.event_id LIMIT 1) AS previous_event_id
    FROM live_event e)
SELECT event_id, days_before, num_tickets,
       (SELECT count(*) FROM sales s
        WHERE s.event_id = d.event_id AND s.days_before >= d.days_before) AS tickets_to_date,
       previous_event_id,
       CASE WHEN previous_event_id IS NOT NULL THEN
           (SELECT count(*) FROM sales s
            WHERE s.event_id = previous_event_id AND s.days_before >= d.days_before)
       END AS previous_to_date
FROM (SELECT event_id, days_before, count(*) AS num_tickets FROM sales GROUP BY ALL) d
JOIN editions USING (event_id)
