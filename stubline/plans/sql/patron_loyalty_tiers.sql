SELECT cust_id, count(*) AS num_orders, dense_rank() OVER (ORDER BY count(*)) AS tier
FROM ticket_order WHERE cust_id IS NOT NULL GROUP BY cust_id
