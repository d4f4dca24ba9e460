-- uses: performer_requests
WITH judged AS (
    SELECT *, CASE len(type_ids) WHEN 0 THEN 'missing_type' WHEN 1 THEN NULL
                   ELSE 'ambiguous_type' END AS reason
    FROM performer_requests
)
SELECT request_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(performer_id), 0) FROM performer)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END
           AS performer_id,
       CASE WHEN reason IS NULL THEN type_ids[1] END AS performer_type_id, performer_name, reason
FROM judged
