-- uses: event_sales
SELECT * FROM event_sales WHERE num_tickets > (SELECT avg(num_tickets) FROM event_sales)
