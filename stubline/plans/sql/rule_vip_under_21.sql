-- uses: young_vip_orders
SELECT * FROM young_vip_orders
