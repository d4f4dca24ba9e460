-- uses: counted_genders, ticket_requests
WITH sold AS (
    SELECT *
    FROM (SELECT ticket_id, order_id, event_seller_id FROM ticket
          UNION ALL SELECT NULL, order_id, event_seller_id FROM ticket_requests)
    JOIN event_seller USING (event_seller_id)
    JOIN ticket_order USING (order_id) JOIN patron USING (cust_id)
)
SELECT 'gender_attendance' AS rule_name, lower(rtrim(event_name, ' ')) AS violation_key,
       count(ticket_id) AS tickets_before, count(*) AS tickets_after
FROM sold JOIN live_event USING (event_id) WHERE gender_id IN (FROM counted_genders)
GROUP BY violation_key HAVING tickets_before <= 30 AND tickets_after > 30
UNION ALL
SELECT 'seller_under_18', CAST(ticket_seller_id AS TEXT), count(ticket_id), count(*)
FROM sold JOIN ticket_seller USING (ticket_seller_id)
WHERE CAST(cust_dob + INTERVAL 18 YEAR AS DATE) > DATE '2025-02-28'
GROUP BY ticket_seller_id HAVING count(ticket_id) = 0
