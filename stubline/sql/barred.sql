-- uses: purchases
SELECT DISTINCT ticket_seller.* FROM ticket_seller JOIN purchases USING (ticket_seller_id)
WHERE CAST(cust_dob + INTERVAL 18 YEAR AS DATE) > DATE '2025-02-28'
