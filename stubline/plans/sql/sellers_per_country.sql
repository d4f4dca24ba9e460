SELECT lower(rtrim(ticket_seller_country, ' ')) AS country, count(*) AS num_sellers,
       count(DISTINCT ticket_seller_country) AS num_spellings
FROM ticket_seller GROUP BY ALL
