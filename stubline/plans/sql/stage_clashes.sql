WITH timed AS (
    SELECT *, end_us + if(end_us < start_us, 86400000000, 0) AS ends
    FROM performance WHERE start_us IS NOT NULL AND end_us IS NOT NULL
)
SELECT a.performance_id AS first_id, b.performance_id AS second_id, event_id, stage_id,
       least(a.ends, b.ends) - greatest(a.start_us, b.start_us) AS overlap_us,
       coalesce(a.performer_id = b.performer_id, false) AS same_performer
FROM timed a JOIN timed b USING (event_id, stage_id)
WHERE first_id < second_id AND overlap_us > 0
