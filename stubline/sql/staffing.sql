-- uses: security_roles
SELECT event_id, count(*) FILTER (role_id IN (FROM security_roles)) AS num_security
FROM live_event LEFT JOIN gig USING (event_id)
GROUP BY event_id
