-- uses: judged_performances, judged_listings, dated_requests, performer_requests
WITH added AS (
    SELECT request_kind, lower(rtrim(event_name, ' ')) AS event_key, first_day, last_day,
           lower(rtrim(ticket_seller_name, ' ')) AS seller_key,
           lower(rtrim(ticket_seller_country, ' ')) AS country_key
    FROM dated_requests
    WHERE request_kind = 'seller'
       OR request_kind = 'event' AND (begin_date IS NULL) = (first_day IS NULL)
                                 AND (end_date IS NULL) = (last_day IS NULL)),
refused AS (
    SELECT request_id, request_kind, reason AS first_reason, 1 AS sellers,
           len(event_ids) + (SELECT count(*) FROM added a WHERE a.request_kind = 'event'
                             AND event_key = lower(rtrim(r.event_name, ' '))) AS events,
           len(performer_ids) + (
               SELECT count(*) FROM performer_requests p WHERE len(type_ids) = 1
               AND lower(rtrim(p.performer_name, ' ')) = lower(rtrim(r.performer_name, ' ')))
               AS performers,
           len(stage_ids) AS stages,
           (SELECT max(performance_id) FROM performance) AS highest,
           (SELECT count(*) - count(reason) FROM judged_performances) AS loaded
    FROM judged_performances r WHERE reason IS NOT NULL
    UNION ALL
    SELECT request_id, request_kind, reason,
           len(seller_ids) + (SELECT count(*) FROM added a WHERE a.request_kind = 'seller'
                              AND seller_key = lower(rtrim(r.ticket_seller_name, ' '))
                              AND country_key = lower(rtrim(r.ticket_seller_country, ' '))),
           len(event_ids) + (SELECT count(*) FROM added a WHERE a.request_kind = 'event'
                             AND event_key = lower(rtrim(r.event_name, ' '))
                             AND a.first_day = r.first_day AND a.last_day = r.last_day),
           1, 1,
           (SELECT max(event_seller_id) FROM event_seller),
           (SELECT count(*) - count(reason) FROM judged_listings)
    FROM judged_listings r WHERE reason IS NOT NULL),
retried AS (
    SELECT *, CASE
        WHEN first_reason IN ('bad_time', 'bad_date') THEN first_reason
        WHEN sellers <> 1 THEN if(sellers = 0, 'missing_seller', 'ambiguous_seller')
        WHEN events <> 1 THEN if(events = 0, 'missing_event', 'ambiguous_event')
        WHEN performers <> 1 THEN if(performers = 0, 'missing_performer', 'ambiguous_performer')
        WHEN stages <> 1 THEN if(stages = 0, 'missing_stage', 'ambiguous_stage')
        END AS reason
    FROM refused)
SELECT request_id, request_kind, first_reason, reason,
       CASE WHEN reason IS NULL THEN coalesce(highest, 0) + loaded
            + row_number() OVER (PARTITION BY request_kind, reason ORDER BY request_id) END AS new_id
FROM retried
