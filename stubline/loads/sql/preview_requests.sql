-- uses: dated_requests
SELECT request_id, batch_id, requested_at, request_kind, event_name,
       first_day AS begin_date, last_day AS end_date,
       CASE WHEN (begin_date IS NOT NULL AND first_day IS NULL)
              OR (end_date IS NOT NULL AND last_day IS NULL) THEN 'bad_date' END AS reason
FROM dated_requests WHERE request_kind = 'event'
