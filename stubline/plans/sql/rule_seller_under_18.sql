-- uses: barred
SELECT ticket_seller_id, ticket_seller_name FROM barred
