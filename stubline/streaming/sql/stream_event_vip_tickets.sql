-- uses: vip_fees
SELECT event_id, count(*) AS num_tickets,
       count(*) FILTER (fee_id IN (FROM vip_fees)) AS num_of_vvip_and_vip,
       max(issued_at) AS last_issued_at
FROM live_event JOIN event_seller USING (event_id) JOIN ticket USING (event_seller_id)
LEFT JOIN ticket_order USING (order_id)
GROUP BY event_id
