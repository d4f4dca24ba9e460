SELECT order_id, ordered_at, cust_id, cust_fname, cust_lname
FROM ticket_order JOIN patron USING (cust_id)
