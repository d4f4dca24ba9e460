-- uses: barred, ticket_requests
WITH judged AS (
    SELECT request_id, r.order_id, r.event_seller_id, CASE
        WHEN o.order_id IS NULL THEN 'missing_order'
        WHEN l.event_seller_id IS NULL THEN 'missing_listing'
        WHEN l.ticket_seller_id IN (SELECT ticket_seller_id FROM barred) THEN 'barred_seller'
        WHEN CAST(cust_dob + INTERVAL 18 YEAR AS DATE) > DATE '2025-02-28' THEN 'under_18'
        END AS reason
    FROM ticket_requests r LEFT JOIN ticket_order o USING (order_id)
    LEFT JOIN event_seller l USING (event_seller_id) LEFT JOIN patron p ON p.cust_id = o.cust_id
)
SELECT request_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(ticket_id), 0) FROM ticket)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS ticket_id,
       order_id, event_seller_id, reason
FROM judged
