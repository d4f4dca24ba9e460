-- uses: event_sales
SELECT *, rank() OVER (ORDER BY num_tickets DESC) AS ticket_rank FROM event_sales
