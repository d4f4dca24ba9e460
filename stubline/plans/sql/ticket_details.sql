-- uses: fees
SELECT ticket_id, order_id, event_name, ticket_seller_name, fee_name
FROM ticket JOIN event_seller USING (event_seller_id) JOIN live_event USING (event_id)
JOIN ticket_seller USING (ticket_seller_id)
JOIN ticket_order USING (order_id) JOIN fees USING (fee_id)
