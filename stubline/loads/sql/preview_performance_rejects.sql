-- uses: judged_performances
SELECT request_id, batch_id, requested_at, request_kind,
       event_name, performer_name, stage_name, start_time, end_time, reason
FROM judged_performances WHERE reason IS NOT NULL
