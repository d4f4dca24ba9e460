-- uses: listing_requests
WITH found AS (
    SELECT request_id, 'seller' AS lookup_name, seller_ids AS ids FROM listing_requests
    UNION ALL SELECT request_id, 'event', event_ids FROM listing_requests
)
SELECT request_id, lookup_name, len(ids) AS num_matches,
       CASE len(ids) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END
           AS status,
       CASE WHEN len(ids) = 1 THEN ids[1] END AS resolved_id
FROM found
