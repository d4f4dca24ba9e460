-- uses: orchestra_types
SELECT event_id, count(*) AS num_sets,
       CAST(sum(floor(end_us / 60e6) - floor(start_us / 60e6)) AS BIGINT) AS played
FROM live_event JOIN performance USING (event_id) JOIN performer USING (performer_id)
WHERE performer_type_id IN (FROM orchestra_types)
GROUP BY ALL
