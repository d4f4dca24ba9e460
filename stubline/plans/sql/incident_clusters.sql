WITH RECURSIVE links AS (
    SELECT DISTINCT x.incident_id AS a, y.incident_id AS b
    FROM incident_log x JOIN incident_log y USING (ticket_id)
), reached AS (
    SELECT incident_id AS node, incident_id AS root FROM incident_log
    WHERE incident_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, root FROM reached JOIN links ON a = node
), placed AS (
    SELECT node, min(root) AS case_id FROM reached GROUP BY node
)
SELECT node AS incident_id, case_id, case_incidents, case_tickets
FROM placed JOIN (
    SELECT case_id, count(DISTINCT incident_id) AS case_incidents,
           count(DISTINCT ticket_id) AS case_tickets
    FROM placed JOIN incident_log ON incident_id = node GROUP BY ALL
) USING (case_id)
