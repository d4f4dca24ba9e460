SELECT performance_id, event_id,
       CAST(floor(end_us / 60e6) - floor(start_us / 60e6) AS BIGINT) AS minutes
FROM performance
