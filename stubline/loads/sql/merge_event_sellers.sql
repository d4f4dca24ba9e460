-- uses: judged_listings
WITH wanted AS (
    SELECT seller_ids[1] AS ticket_seller_id, event_ids[1] AS event_id,
           count(*) AS num_requests, min(request_id) AS first_request
    FROM judged_listings WHERE reason IS NULL GROUP BY ALL
), listed AS (
    SELECT ticket_seller_id, event_id, min(event_seller_id) AS listed_id
    FROM event_seller GROUP BY ALL
)
SELECT ticket_seller_id, event_id,
       coalesce(listed_id, (SELECT coalesce(max(event_seller_id), 0) FROM event_seller)
           + row_number() OVER (PARTITION BY listed_id ORDER BY first_request)) AS event_seller_id,
       num_requests, if(listed_id IS NULL, 'inserted', 'kept') AS outcome
FROM wanted LEFT JOIN listed USING (ticket_seller_id, event_id)
