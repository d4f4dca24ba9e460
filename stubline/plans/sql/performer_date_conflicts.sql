-- uses: bookings
WITH dated AS (
    SELECT * FROM bookings WHERE begin_date <= end_date
)
SELECT performer_id, a.event_id, count(*) AS num_conflicts, min(b.event_id) AS first_other_event_id
FROM dated a JOIN dated b USING (performer_id)
WHERE a.event_id <> b.event_id AND a.begin_date <= b.end_date AND b.begin_date <= a.end_date
GROUP BY ALL
