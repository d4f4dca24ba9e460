WITH visits AS (
    SELECT DISTINCT event_id, cust_id
    FROM live_event JOIN event_seller USING (event_id)
    JOIN ticket USING (event_seller_id) JOIN ticket_order USING (order_id)
    WHERE cust_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS buyers FROM visits QUALIFY buyers >= 5
)
SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM sized a JOIN sized b ON a.cust_id = b.cust_id AND a.event_id < b.event_id
GROUP BY a.event_id, b.event_id, a.buyers, b.buyers HAVING similarity >= 0.3
