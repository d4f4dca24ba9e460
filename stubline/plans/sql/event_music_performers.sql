-- uses: music_types
SELECT event_id, event_name,
       (SELECT count(DISTINCT performer_id) FROM performance p JOIN performer USING (performer_id)
        WHERE p.event_id = e.event_id AND performer_type_id IN (FROM music_types))
           AS num_music_performers
FROM live_event e
