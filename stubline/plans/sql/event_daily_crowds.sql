-- uses: event_sales
SELECT event_id, end_date - begin_date + 1 AS num_days, coalesce(s.num_tickets, 0) AS num_tickets,
       CASE WHEN num_days > 0 THEN coalesce(s.num_tickets, 0) / num_days END AS tickets_per_day
FROM live_event LEFT JOIN event_sales s USING (event_id)
