SELECT cust_id, count(*) AS est_tickets, CAST(sum(count(*)) OVER () AS BIGINT) AS total_tickets
FROM ticket JOIN ticket_order USING (order_id) WHERE cust_id IS NOT NULL
GROUP BY cust_id
QUALIFY est_tickets * 1000 >= total_tickets
