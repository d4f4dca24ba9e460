-- uses: purchases
SELECT ticket_seller_id, count(*) AS num_offences, min(issued_at) AS barred_since,
       first(ticket_id ORDER BY issued_at, ticket_id) AS first_ticket_id
FROM purchases JOIN ticket_seller USING (ticket_seller_id)
WHERE CAST(cust_dob + INTERVAL 18 YEAR AS DATE) > CAST(issued_at AS DATE)
GROUP BY ticket_seller_id
