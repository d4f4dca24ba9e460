SELECT performer_id, performer_name, count(*) AS num_of_event
FROM performer JOIN performance USING (performer_id) JOIN live_event USING (event_id)
GROUP BY ALL
