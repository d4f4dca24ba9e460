-- uses: listing_requests
SELECT request_id, len(event_ids) AS num_matches,
       CASE len(event_ids) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END
           AS status,
       CASE WHEN len(event_ids) = 1 THEN event_ids[1] END AS resolved_id
FROM listing_requests
