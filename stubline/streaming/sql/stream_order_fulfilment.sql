SELECT o.order_id, count(ticket_id) AS prompt_tickets,
       min(epoch_us(issued_at) - epoch_us(ordered_at)) // 1000000 AS wait_seconds
FROM ticket_order o LEFT JOIN ticket t
  ON t.order_id = o.order_id AND issued_at BETWEEN ordered_at AND ordered_at + INTERVAL 60 MINUTE
WHERE ordered_at IS NOT NULL
GROUP BY o.order_id
