-- uses: gigs_and_tickets
SELECT event_id, event_id IN (SELECT event_id FROM live_event) AS is_known,
       coalesce(g.num_gigs, 0) AS num_gigs, coalesce(g.num_tickets, 0) AS num_tickets,
       CASE WHEN g.num_tickets IS NULL THEN 'staff_only' WHEN g.num_gigs IS NULL THEN 'tickets_only'
            ELSE 'both' END AS status,
       coalesce(g.num_tickets, 0) / g.num_gigs AS tickets_per_gig
FROM gigs_and_tickets g
