-- uses: counted_genders, purchases
SELECT lower(rtrim(event_name, ' ')) AS name_key, count(*) AS num_tickets,
       CAST(list(issued_at ORDER BY issued_at NULLS LAST)[31] AS DATE) AS crossed_on
FROM purchases JOIN live_event USING (event_id)
WHERE gender_id IN (FROM counted_genders)
GROUP BY name_key HAVING count(*) > 30
