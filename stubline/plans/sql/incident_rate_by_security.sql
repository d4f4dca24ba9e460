-- uses: musician_types, injury_types, staffing
WITH banded AS (
    SELECT event_id,
           CASE WHEN num_security = 0 THEN 'none' WHEN num_security < 7 THEN 'under_7'
                ELSE '7_plus' END AS security_band,
           EXISTS (FROM performance p JOIN performer USING (performer_id)
                   WHERE p.event_id = s.event_id AND performer_type_id IN (FROM musician_types))
               AS has_musician
    FROM staffing s
), sold AS (
    SELECT event_id, ticket_id,
           ticket_id IN (SELECT ticket_id FROM incident_log) AS involved,
           ticket_id IN (SELECT ticket_id FROM incident_log
                         WHERE incident_type_id IN (FROM injury_types)) AS injured
    FROM ticket JOIN event_seller USING (event_seller_id)
)
SELECT security_band, has_musician, count(DISTINCT event_id) AS num_events,
       count(ticket_id) AS num_tickets,
       count(*) FILTER (involved) AS incident_tickets, count(*) FILTER (injured) AS injury_tickets,
       incident_tickets / nullif(num_tickets, 0) AS incident_rate
FROM banded LEFT JOIN sold USING (event_id)
GROUP BY security_band, has_musician
