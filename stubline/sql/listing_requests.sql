-- uses: dated_requests
SELECT *,
       ARRAY(SELECT ticket_seller_id FROM ticket_seller s
             WHERE lower(rtrim(s.ticket_seller_name, ' ')) = lower(rtrim(r.ticket_seller_name, ' '))
               AND lower(rtrim(s.ticket_seller_country, ' '))
                   = lower(rtrim(r.ticket_seller_country, ' '))) AS seller_ids,
       ARRAY(SELECT event_id FROM live_event e
             WHERE lower(rtrim(e.event_name, ' ')) = lower(rtrim(r.event_name, ' '))
               AND e.begin_date = first_day AND e.end_date = last_day) AS event_ids
FROM dated_requests r WHERE request_kind = 'event_seller'
