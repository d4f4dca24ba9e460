WITH sold AS (
    SELECT event_seller_id, ticket_seller_id, event_id, count(ticket_id) AS tickets
    FROM event_seller LEFT JOIN ticket USING (event_seller_id)
    WHERE ticket_seller_id IS NOT NULL AND event_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_seller_id, min(event_seller_id) OVER copies AS survivor_id, tickets AS tickets_moved,
       CAST(sum(tickets) OVER copies AS BIGINT) AS survivor_tickets
FROM sold
WINDOW copies AS (PARTITION BY ticket_seller_id, event_id)
QUALIFY event_seller_id <> survivor_id
