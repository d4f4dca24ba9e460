-- uses: vip_fees, fees, order_requests
WITH judged AS (
    SELECT request_id, r.cust_id, r.fee_id, CASE
        WHEN patron.cust_id IS NULL THEN 'missing_patron'
        WHEN fees.fee_id IS NULL THEN 'missing_fee'
        WHEN r.fee_id IN (FROM vip_fees)
         AND CAST(cust_dob + INTERVAL 21 YEAR AS DATE) > DATE '2025-02-28' THEN 'vip_under_21'
        END AS reason
    FROM order_requests r LEFT JOIN patron USING (cust_id) LEFT JOIN fees USING (fee_id)
)
SELECT request_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(order_id), 0) FROM ticket_order)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS order_id,
       cust_id, fee_id, reason
FROM judged
