-- uses: barred, crowded_names, thinly_staffed, young_vip_orders
SELECT 'gender_attendance' AS rule_name, count(*) AS num_violations FROM crowded_names
UNION ALL SELECT 'musician_security_literal', count(*) FROM thinly_staffed
UNION ALL SELECT 'vip_under_21', count(*) FROM young_vip_orders
UNION ALL SELECT 'seller_under_18', count(*) FROM barred
