SELECT order_id, count(ticket_id) AS num_tickets
FROM ticket_order LEFT JOIN ticket USING (order_id) GROUP BY ALL
