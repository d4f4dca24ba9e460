-- uses: vip_fees, incident_types
SELECT incident_type_id, incident_type_name, count(*) AS num_of_vvip_and_vip_ticket
FROM incident_types JOIN incident_log USING (incident_type_id)
JOIN ticket USING (ticket_id) JOIN ticket_order USING (order_id)
WHERE fee_id IN (FROM vip_fees)
GROUP BY ALL
