-- uses: performer_requests
SELECT request_id, len(type_ids) AS num_matches,
       CASE len(type_ids) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END
           AS status,
       CASE WHEN len(type_ids) = 1 THEN type_ids[1] END AS resolved_id
FROM performer_requests
