-- uses: incident_links
SELECT ticket_seller.*, coalesce(links, 0) AS num_links, coalesce(injuries, 0) AS num_injury_links,
       CAST(injuries / links AS FLOAT) AS pct_of_injury_before_2010
FROM ticket_seller LEFT JOIN incident_links USING (ticket_seller_id)
