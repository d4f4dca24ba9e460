-- uses: musician_types, staffing, judged_performances
WITH checked AS (
    SELECT request_id, event_id, performer_id, num_security,
           (performer_type_id IN (FROM musician_types) AND num_security < 7) IS NOT TRUE AS accepted
    FROM judged_performances JOIN staffing ON event_id = event_ids[1]
    JOIN performer ON performer_id = performer_ids[1]
    WHERE reason IS NULL
)
SELECT request_id,
       CASE WHEN accepted THEN (SELECT coalesce(max(performance_id), 0) FROM performance)
            + row_number() OVER (PARTITION BY accepted ORDER BY request_id) END AS performance_id,
       event_id, performer_id, num_security, accepted
FROM checked
