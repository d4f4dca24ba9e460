-- uses: injury_types, incident_types
SELECT ticket_seller_id, count(*) AS links,
       count(*) FILTER (incident_type_id IN (FROM injury_types)) AS injuries
FROM incident_types JOIN incident_log USING (incident_type_id) JOIN ticket USING (ticket_id)
JOIN event_seller USING (event_seller_id) JOIN live_event USING (event_id)
JOIN ticket_seller USING (ticket_seller_id)
WHERE begin_date < DATE '2010-01-01'
GROUP BY ticket_seller_id
