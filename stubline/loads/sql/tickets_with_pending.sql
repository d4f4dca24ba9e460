-- uses: ticket_requests
SELECT *, CAST(NULL AS BIGINT) AS request_id, false AS pending FROM ticket
UNION ALL
SELECT NULL, order_id, event_seller_id, requested_at, request_id, true FROM ticket_requests
