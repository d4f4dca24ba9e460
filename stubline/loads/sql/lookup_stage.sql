-- uses: performance_requests
SELECT request_id, len(stage_ids) AS num_matches,
       CASE len(stage_ids) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END
           AS status,
       CASE WHEN len(stage_ids) = 1 THEN stage_ids[1] END AS resolved_id
FROM performance_requests
