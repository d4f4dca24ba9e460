-- uses: orchestra_sets, vip_sales
SELECT live_event.*, coalesce(vip_tickets, 0) AS num_of_vvip_and_vip, played AS total_orchestra_time
FROM live_event LEFT JOIN vip_sales USING (event_id) LEFT JOIN orchestra_sets USING (event_id)
