-- uses: incident_types
SELECT CAST(reported_at AS DATE) - CAST(back AS INT) AS window_start, incident_type_id,
       count(DISTINCT incident_id) AS num_incidents, count(DISTINCT ticket_id) AS num_tickets
FROM (SELECT *, unnest(range(7)) AS back FROM incident_log WHERE reported_at IS NOT NULL)
JOIN incident_types USING (incident_type_id)
GROUP BY ALL
