-- uses: performer_requests, judged_performances, judged_listings
WITH rejudged AS (
    SELECT reason IS DISTINCT FROM 'bad_time' AND len(event_ids) = 1 AND len(stage_ids) = 1
           AND 1 = len(performer_ids) + (
               SELECT count(*) FROM performer_requests p WHERE len(type_ids) = 1
               AND lower(rtrim(p.performer_name, ' ')) = lower(rtrim(r.performer_name, ' '))
           ) AS passes
    FROM judged_performances r
)
SELECT 'performer' AS request_kind, count(*) FILTER (len(type_ids) = 1) AS num_accepted,
       count(*) - num_accepted AS num_rejected,
       num_accepted + (SELECT count(*) FROM performer) AS table_rows
FROM performer_requests
UNION ALL
SELECT 'performance', count(*) FILTER (passes) AS n, count(*) - n,
       n + (SELECT count(*) FROM performance)
FROM rejudged
UNION ALL
SELECT 'event_seller', count(*) FILTER (reason IS NULL) AS n, count(*) - n,
       n + (SELECT count(*) FROM event_seller)
FROM judged_listings
