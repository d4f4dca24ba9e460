SELECT event_id, num_gigs, num_tickets
FROM (SELECT event_id, count(*) AS num_gigs FROM gig GROUP BY ALL)
FULL JOIN (SELECT event_id, count(*) AS num_tickets
           FROM ticket JOIN event_seller USING (event_seller_id) GROUP BY ALL) USING (event_id)
WHERE event_id IS NOT NULL
