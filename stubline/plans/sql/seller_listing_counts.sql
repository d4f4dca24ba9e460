SELECT *, (SELECT count(*) FROM event_seller l WHERE l.ticket_seller_id = s.ticket_seller_id)
              AS num_listings
FROM ticket_seller s
