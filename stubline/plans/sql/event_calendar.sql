SELECT event_id, event_name, begin_date AS first_day, end_date AS last_day,
       end_date - begin_date + 1 AS num_days
FROM live_event
