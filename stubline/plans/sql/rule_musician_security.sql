-- uses: musician_types, staffing
SELECT performance_id, event_id, performer_id, num_security
FROM performance JOIN performer USING (performer_id) JOIN staffing USING (event_id)
WHERE performer_type_id IN (FROM musician_types) AND num_security < 7
