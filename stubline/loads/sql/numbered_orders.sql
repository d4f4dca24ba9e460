-- uses: order_requests
SELECT request_id, batch_id, cust_id, fee_id, requested_at AS ordered_at,
       (SELECT coalesce(max(order_id), 0) FROM ticket_order)
           + row_number() OVER (ORDER BY request_id) AS order_id
FROM order_requests
