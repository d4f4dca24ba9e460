SELECT * FROM ticket WHERE order_id IS NULL OR event_seller_id IS NULL
