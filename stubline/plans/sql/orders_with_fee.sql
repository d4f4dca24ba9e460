-- uses: fees
SELECT order_id, cust_id, fee_name, ordered_at FROM ticket_order JOIN fees USING (fee_id)
WHERE lower(rtrim(fee_name, ' ')) IN ('vip', 'vvip')
