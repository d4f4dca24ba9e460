SELECT event_seller_id, count(*) AS num_tickets, count(order_id) AS num_with_order
FROM ticket GROUP BY ALL
