-- uses: vip_fees, young_vip_orders, order_requests
WITH batches AS (
    SELECT batch_id, count(*) AS num_requests, (SELECT count(*) FROM young_vip_orders) AS old,
           count(*) FILTER (fee_id IN (FROM vip_fees)
               AND CAST(cust_dob + INTERVAL 21 YEAR AS DATE) > DATE '2025-02-28') AS added
    FROM order_requests LEFT JOIN patron USING (cust_id)
    GROUP BY batch_id
)
SELECT batch_id, 'stored' AS baseline, num_requests, added + old AS violations_after,
       added + old = 0 AS accepted
FROM batches
UNION ALL
SELECT batch_id, 'cleaned', num_requests, added, added = 0 FROM batches
