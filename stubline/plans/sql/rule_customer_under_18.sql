SELECT cust_id, cust_dob, CAST(cust_dob + INTERVAL 18 YEAR AS DATE) AS adult_on
FROM patron WHERE adult_on > DATE '2025-02-28'
