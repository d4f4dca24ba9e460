-- uses: vip_fees
WITH spaced AS (
    SELECT *, ordered_at > lag(ordered_at) OVER (PARTITION BY cust_id ORDER BY ordered_at)
                           + INTERVAL 30 MINUTE AS after_gap
    FROM ticket_order WHERE cust_id IS NOT NULL AND ordered_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY cust_id ORDER BY ordered_at)
                  AS session_no
    FROM spaced
)
SELECT cust_id, min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       count(*) AS num_orders, count(*) FILTER (fee_id IN (FROM vip_fees)) AS num_vip_orders
FROM numbered GROUP BY cust_id, session_no
