-- uses: performance_requests
SELECT request_id, len(performer_ids) AS num_matches,
       CASE len(performer_ids) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END
           AS status,
       CASE WHEN len(performer_ids) = 1 THEN performer_ids[1] END AS resolved_id
FROM performance_requests
