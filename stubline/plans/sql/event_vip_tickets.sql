-- uses: vip_sales
SELECT event_id, event_name, coalesce(vip_tickets, 0) AS num_of_vvip_and_vip
FROM live_event LEFT JOIN vip_sales USING (event_id)
