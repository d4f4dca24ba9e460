-- uses: orchestra_sets, vip_sales
SELECT event_id, event_name, played AS total_orchestra_time,
       coalesce(vip_tickets, 0) AS num_of_vvip_and_vip
FROM live_event JOIN orchestra_sets USING (event_id) LEFT JOIN vip_sales USING (event_id)
WHERE played IS NOT NULL
