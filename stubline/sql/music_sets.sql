-- uses: music_types
SELECT performer_id, count(*) AS music_count
FROM performer JOIN performance USING (performer_id) JOIN live_event USING (event_id)
WHERE performer_type_id IN (FROM music_types)
GROUP BY ALL
