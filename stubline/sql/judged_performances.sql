-- uses: performance_requests
SELECT *, CASE
    WHEN (start_time IS NOT NULL AND start_us IS NULL)
      OR (end_time IS NOT NULL AND end_us IS NULL) THEN 'bad_time'
    WHEN len(event_ids) = 0 THEN 'missing_event'
    WHEN len(event_ids) > 1 THEN 'ambiguous_event'
    WHEN len(performer_ids) = 0 THEN 'missing_performer'
    WHEN len(performer_ids) > 1 THEN 'ambiguous_performer'
    WHEN len(stage_ids) = 0 THEN 'missing_stage'
    WHEN len(stage_ids) > 1 THEN 'ambiguous_stage'
    END AS reason
FROM performance_requests
