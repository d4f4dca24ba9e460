SELECT * FROM ticket JOIN event_seller USING (event_seller_id)
JOIN ticket_order USING (order_id) JOIN patron USING (cust_id)
