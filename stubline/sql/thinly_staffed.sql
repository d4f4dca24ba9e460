-- uses: musician_types, staffing
SELECT performance_id, code_name AS performer_type_name, num_security
FROM performance JOIN performer USING (performer_id)
JOIN code_list ON code_id = performer_type_id
JOIN staffing ON staffing.event_id = performance_id
WHERE performer_type_id IN (FROM musician_types) AND num_security BETWEEN 1 AND 6
