SELECT event_id, event_name, count(*) AS num_tickets
FROM live_event JOIN event_seller USING (event_id) JOIN ticket USING (event_seller_id)
GROUP BY ALL
