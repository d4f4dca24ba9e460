-- uses: orchestra_sets
SELECT event_id, coalesce(num_sets, 0) AS num_sets, played AS total_orchestra_time
FROM live_event LEFT JOIN orchestra_sets USING (event_id)
