-- uses: music_sets, orchestra_sets, vip_sales, incident_links
SELECT 'music_count' AS metric, performer_id AS arg_id,
       CAST(coalesce(music_count, 0) AS DOUBLE) AS metric_value
FROM performance LEFT JOIN music_sets USING (performer_id)
UNION
SELECT 'orchestra_minutes', event_id, played
FROM performance LEFT JOIN orchestra_sets USING (event_id)
UNION
SELECT 'vip_tickets', event_id, coalesce(vip_tickets, 0)
FROM event_seller LEFT JOIN vip_sales USING (event_id)
UNION
SELECT 'injury_ratio', ticket_seller_id, injuries / links
FROM event_seller LEFT JOIN incident_links USING (ticket_seller_id)
