SELECT performer_id, performer_name, count(*) AS num_of_ticket
FROM performer JOIN performance USING (performer_id) JOIN live_event USING (event_id)
JOIN event_seller USING (event_id) JOIN ticket USING (event_seller_id)
GROUP BY ALL
