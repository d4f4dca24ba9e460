-- uses: listing_requests
SELECT request_id, len(seller_ids) AS num_matches,
       CASE len(seller_ids) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END
           AS status,
       CASE WHEN len(seller_ids) = 1 THEN seller_ids[1] END AS resolved_id
FROM listing_requests
