-- uses: dated_requests
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN epoch_us(TRY_CAST(start_time AS TIME)) END AS start_us,
           CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN epoch_us(TRY_CAST(end_time AS TIME)) END AS end_us
    FROM dated_requests
)
SELECT request_id, deliveries, start_us, end_us, first_day AS begin_date, last_day AS end_date,
       CASE WHEN request_kind IS NULL OR request_kind NOT IN
                 ('performer', 'performance', 'event_seller', 'event', 'seller', 'order', 'ticket')
                 THEN 'unknown_kind'
            WHEN (start_time IS NOT NULL AND start_us IS NULL)
              OR (end_time IS NOT NULL AND end_us IS NULL) THEN 'bad_time'
            WHEN (begin_date IS NOT NULL AND first_day IS NULL)
              OR (end_date IS NOT NULL AND last_day IS NULL) THEN 'bad_date' END AS reason
FROM timed
JOIN (SELECT request_id, count(*) AS deliveries FROM load_request GROUP BY ALL) USING (request_id)
