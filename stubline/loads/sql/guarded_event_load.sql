-- uses: crowded_names, dated_requests
WITH judged AS (
    SELECT *,
           CASE WHEN (begin_date IS NOT NULL AND first_day IS NULL)
                  OR (end_date IS NOT NULL AND last_day IS NULL) THEN 'bad_date'
                WHEN EXISTS (FROM crowded_names c WHERE lower(rtrim(c.event_name, ' '))
                             IS NOT DISTINCT FROM lower(rtrim(r.event_name, ' ')))
                     THEN 'gender_attendance' END AS reason
    FROM dated_requests r WHERE request_kind = 'event'
)
SELECT request_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(event_id), 0) FROM live_event)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS event_id,
       CASE WHEN reason IS NULL THEN event_name END AS event_name,
       CASE WHEN reason IS NULL THEN first_day END AS begin_date,
       CASE WHEN reason IS NULL THEN last_day END AS end_date,
       reason
FROM judged
