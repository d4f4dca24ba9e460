WITH events AS (
    SELECT event_id, CASE WHEN begin_date < DATE '2010-01-01' AND end_date < DATE '2010-01-01'
                          THEN CAST(year(begin_date) AS INTEGER) END AS archive_year
    FROM live_event),
listings AS (FROM event_seller LEFT JOIN events USING (event_id)),
tickets AS (FROM ticket LEFT JOIN listings USING (event_seller_id))
SELECT table_name, archive_year, count(*) AS num_rows, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'live_event' AS table_name, event_id AS id, archive_year FROM events
    UNION ALL SELECT 'performance', performance_id, archive_year
              FROM performance LEFT JOIN events USING (event_id)
    UNION ALL SELECT 'gig', gig_id, archive_year FROM gig LEFT JOIN events USING (event_id)
    UNION ALL SELECT 'event_seller', event_seller_id, archive_year FROM listings
    UNION ALL SELECT 'ticket', ticket_id, archive_year FROM tickets
    UNION ALL SELECT 'incident_log', incident_id, archive_year
              FROM incident_log LEFT JOIN tickets USING (ticket_id)
    UNION ALL SELECT 'ticket_order', order_id,
                     CASE WHEN count(archive_year) = count(*) THEN max(archive_year) END
              FROM ticket_order LEFT JOIN tickets USING (order_id) GROUP BY order_id)
GROUP BY ALL
