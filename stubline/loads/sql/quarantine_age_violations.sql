-- uses: vip_fees
WITH minors AS (FROM patron WHERE cust_dob + INTERVAL 18 YEAR > DATE '2025-02-28'),
barred_orders AS (
    SELECT order_id, cust_id,
           CASE WHEN cust_id IN (SELECT cust_id FROM minors) THEN 'under_18'
                WHEN fee_id IN (FROM vip_fees) AND cust_dob + INTERVAL 21 YEAR > DATE '2025-02-28'
                THEN 'vip_under_21' END AS reason
    FROM ticket_order JOIN patron USING (cust_id)),
chains AS (
    FROM barred_orders LEFT JOIN ticket USING (order_id) LEFT JOIN incident_log USING (ticket_id)
    WHERE reason IS NOT NULL)
SELECT 'patron' AS table_name, cust_id AS row_id, cust_id, 'under_18' AS reason,
       count(incident_id) AS incident_rows
FROM minors LEFT JOIN chains USING (cust_id) GROUP BY cust_id
UNION ALL
SELECT 'ticket_order', order_id, cust_id, reason, count(incident_id) FROM chains GROUP BY ALL
UNION ALL
SELECT 'ticket', ticket_id, cust_id, reason, count(incident_id) FROM chains
WHERE ticket_id IS NOT NULL GROUP BY ALL
