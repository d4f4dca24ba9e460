SELECT ticket_id, order_id, event_seller_id, issued_at FROM ticket
