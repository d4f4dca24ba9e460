-- uses: counted_genders, purchases
SELECT min(event_name) AS event_name, count(*) AS num_tickets
FROM purchases JOIN live_event USING (event_id)
WHERE gender_id IN (FROM counted_genders)
GROUP BY lower(rtrim(live_event.event_name, ' ')) HAVING count(*) > 30
