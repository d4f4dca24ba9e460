-- uses: judged_performances
SELECT request_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(performance_id), 0) FROM performance)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END
           AS performance_id,
       CASE WHEN reason IS NULL THEN event_ids[1] END AS event_id,
       CASE WHEN reason IS NULL THEN performer_ids[1] END AS performer_id,
       CASE WHEN reason IS NULL THEN stage_ids[1] END AS stage_id,
       CASE WHEN reason IS NULL THEN start_us END AS start_us,
       CASE WHEN reason IS NULL THEN end_us END AS end_us,
       reason
FROM judged_performances
