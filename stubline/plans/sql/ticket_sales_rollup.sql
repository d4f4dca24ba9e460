-- uses: fees
WITH sold AS (
    SELECT order_id, CAST(year(begin_date) AS INT) AS event_year,
           lower(rtrim(ticket_seller_country, ' ')) AS country,
           lower(rtrim(fee_name, ' ')) AS fee_name
    FROM ticket LEFT JOIN event_seller USING (event_seller_id) LEFT JOIN live_event USING (event_id)
    LEFT JOIN ticket_seller USING (ticket_seller_id)
    LEFT JOIN ticket_order USING (order_id) LEFT JOIN fees USING (fee_id)
)
SELECT CAST(3 - bit_count(grouping(event_year, country, fee_name)) AS INT) AS detail,
       event_year, country, fee_name,
       count(*) AS num_tickets, count(DISTINCT order_id) AS num_orders
FROM sold GROUP BY ROLLUP (event_year, country, fee_name) HAVING count(*) > 0
