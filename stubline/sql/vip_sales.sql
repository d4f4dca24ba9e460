-- uses: vip_fees
SELECT event_id, count(*) AS vip_tickets
FROM live_event JOIN event_seller USING (event_id)
JOIN ticket USING (event_seller_id) JOIN ticket_order USING (order_id)
WHERE fee_id IN (FROM vip_fees)
GROUP BY ALL
