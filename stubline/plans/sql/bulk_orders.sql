SELECT order_id, count(order_id) AS num_tickets FROM ticket GROUP BY ALL HAVING num_tickets > 10
