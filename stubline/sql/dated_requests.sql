SELECT DISTINCT *,
       CASE WHEN regexp_full_match(begin_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND begin_date >= '0001' THEN TRY_CAST(begin_date AS DATE) END AS first_day,
       CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND end_date >= '0001' THEN TRY_CAST(end_date AS DATE) END AS last_day
FROM load_request
