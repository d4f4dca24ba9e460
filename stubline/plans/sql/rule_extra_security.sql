-- uses: counted_genders, purchases, staffing
SELECT event_id, count(*) AS num_tickets, num_security, greatest(14 - num_security, 0) AS shortfall
FROM purchases JOIN staffing USING (event_id)
WHERE gender_id IN (FROM counted_genders)
GROUP BY event_id, num_security HAVING count(*) > 30
