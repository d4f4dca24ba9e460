-- uses: judged_listings
SELECT request_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(event_seller_id), 0) FROM event_seller)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END
           AS event_seller_id,
       CASE WHEN reason IS NULL THEN seller_ids[1] END AS ticket_seller_id,
       CASE WHEN reason IS NULL THEN event_ids[1] END AS event_id,
       reason
FROM judged_listings
