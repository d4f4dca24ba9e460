-- uses: dated_requests
WITH latest AS (
    SELECT request_id, lower(rtrim(event_name, ' ')) AS name_key, first_day, last_day
    FROM dated_requests
    WHERE request_kind = 'event' AND event_name IS NOT NULL
      AND first_day IS NOT NULL AND last_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name_key, first_day
                               ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1
), compared AS (
    SELECT request_id, last_day, count(event_id) AS matches,
           min(event_id) AS match_id, min(end_date) AS match_end
    FROM latest LEFT JOIN live_event
      ON lower(rtrim(event_name, ' ')) = name_key AND begin_date = first_day
    GROUP BY ALL
)
SELECT request_id,
       CASE matches WHEN 1 THEN match_id
            WHEN 0 THEN (SELECT coalesce(max(event_id), 0) FROM live_event)
                + row_number() OVER (PARTITION BY matches ORDER BY request_id) END AS event_id,
       last_day AS end_date, CASE WHEN matches = 1 THEN match_end END AS old_end_date,
       CASE WHEN matches = 0 THEN 'inserted' WHEN matches > 1 THEN 'ambiguous'
            WHEN match_end = last_day THEN 'unchanged' ELSE 'updated' END AS outcome
FROM compared
