-- uses: barred
SELECT * FROM ticket_seller EXCEPT SELECT * FROM barred
