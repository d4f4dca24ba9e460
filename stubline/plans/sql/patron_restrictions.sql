SELECT cust_id, CAST(cust_dob + INTERVAL 18 YEAR AS DATE) > DATE '2025-02-28' AS under_18,
       CAST(cust_dob + INTERVAL 21 YEAR AS DATE) > DATE '2025-02-28' AS under_21
FROM patron
