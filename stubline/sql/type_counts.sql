-- uses: incident_types
SELECT incident_type_id, incident_type_name, count(DISTINCT incident_id) AS num_of_incidents
FROM incident_types JOIN incident_log USING (incident_type_id)
GROUP BY ALL
