-- uses: security_roles
SELECT event_id, count(*) FILTER (role_id IN (FROM security_roles)) / count(*) AS security_share
FROM gig WHERE event_id IS NOT NULL GROUP BY event_id
