SELECT performer_id,
       nullif(count(*) FILTER (issued_at IS NULL OR issued_at < TIMESTAMP '2024-01-01'), 0)
           AS tickets_before,
       count(*) AS num_of_ticket,
       CASE WHEN tickets_before IS NULL THEN 'inserted'
            WHEN num_of_ticket > tickets_before THEN 'updated' ELSE 'unchanged' END AS outcome
FROM performer JOIN performance USING (performer_id) JOIN live_event USING (event_id)
JOIN event_seller USING (event_id) JOIN ticket USING (event_seller_id)
GROUP BY performer_id
