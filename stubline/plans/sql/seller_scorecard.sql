-- uses: vip_fees, barred
WITH sold AS (
    SELECT ticket_seller_id, count(DISTINCT ticket_id) AS tickets,
           count(DISTINCT ticket_id) FILTER (fee_id IN (FROM vip_fees)) AS vip_tickets,
           count(DISTINCT patron.cust_id) AS patrons, count(DISTINCT incident_id) AS incidents
    FROM ticket JOIN event_seller USING (event_seller_id) LEFT JOIN ticket_order USING (order_id)
    LEFT JOIN patron USING (cust_id) LEFT JOIN incident_log USING (ticket_id)
    GROUP BY ticket_seller_id
)
SELECT ticket_seller_id,
       (SELECT count(*) FROM event_seller l WHERE l.ticket_seller_id = s.ticket_seller_id)
           AS num_listings,
       coalesce(tickets, 0) AS num_tickets, coalesce(vip_tickets, 0) AS num_vip_tickets,
       coalesce(patrons, 0) AS num_patrons, coalesce(incidents, 0) AS num_incidents,
       ticket_seller_id IN (SELECT ticket_seller_id FROM barred) AS barred,
       rank() OVER (PARTITION BY lower(rtrim(ticket_seller_country, ' '))
                    ORDER BY coalesce(tickets, 0) DESC) AS country_rank
FROM ticket_seller s LEFT JOIN sold USING (ticket_seller_id)
