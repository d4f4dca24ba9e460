-- uses: vip_fees
WITH aged AS (
    SELECT *, CAST(cust_dob + INTERVAL 18 YEAR AS DATE) - CAST(ordered_at AS DATE) AS to_18,
           CAST(cust_dob + INTERVAL 21 YEAR AS DATE) - CAST(ordered_at AS DATE) AS to_21
    FROM ticket_order JOIN patron USING (cust_id)
)
SELECT order_id, cust_id, if(to_18 > 0, 'under_18', 'vip_under_21') AS violation,
       if(to_18 > 0, to_18, to_21) AS days_short,
       (SELECT count(*) FROM ticket t WHERE t.order_id = o.order_id) AS num_tickets
FROM aged o
WHERE to_18 > 0 OR (to_21 > 0 AND fee_id IN (FROM vip_fees))
