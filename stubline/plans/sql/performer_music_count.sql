-- uses: music_sets
SELECT performer.*, coalesce(music_count, 0) AS num_of_singers_musicians
FROM performer LEFT JOIN music_sets USING (performer_id)
