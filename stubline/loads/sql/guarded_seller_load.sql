-- uses: barred, seller_requests
WITH judged AS (
    SELECT request_id, (
        SELECT min(ticket_seller_id) FROM barred b
        WHERE lower(rtrim(b.ticket_seller_name, ' ')) = lower(rtrim(r.ticket_seller_name, ' '))
          AND lower(rtrim(b.ticket_seller_country, ' '))
              = lower(rtrim(r.ticket_seller_country, ' '))) AS bar
    FROM seller_requests r
)
SELECT request_id,
       CASE WHEN bar IS NULL THEN (SELECT coalesce(max(ticket_seller_id), 0) FROM ticket_seller)
            + row_number() OVER (PARTITION BY bar IS NULL ORDER BY request_id) END
           AS ticket_seller_id,
       bar AS barred_seller_id
FROM judged
