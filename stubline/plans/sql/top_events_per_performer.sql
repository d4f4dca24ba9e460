-- uses: event_sales, bookings
SELECT performer_id,
       row_number() OVER (PARTITION BY performer_id ORDER BY num_tickets DESC, event_id) AS place,
       event_id, event_name, num_tickets
FROM bookings JOIN event_sales USING (event_id)
QUALIFY place <= 3
