-- uses: vip_fees
SELECT order_id, cust_id, cust_fname, cust_lname FROM ticket_order JOIN patron USING (cust_id)
WHERE fee_id IN (FROM vip_fees) AND CAST(cust_dob + INTERVAL 21 YEAR AS DATE) > DATE '2025-02-28'
