SELECT cust_id, CAST(cust_dob + INTERVAL 18 YEAR AS DATE) AS adult_on,
       CAST(cust_dob + INTERVAL 21 YEAR AS DATE) AS vip_from
FROM patron
