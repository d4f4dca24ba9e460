-- uses: dated_requests, judged_performances, crowded_names, barred, musician_types, staffing
WITH musicians AS (
    SELECT performer_id FROM performer WHERE performer_type_id IN (FROM musician_types)),
understaffed AS (SELECT event_id FROM staffing WHERE num_security < 7),
loadable AS (
    SELECT batch_id, request_kind, false AS violates, (SELECT count(*) FROM crowded_names) AS old
    FROM dated_requests
    WHERE request_kind = 'event' AND (begin_date IS NULL) = (first_day IS NULL)
      AND (end_date IS NULL) = (last_day IS NULL)
    UNION ALL
    SELECT batch_id, request_kind, false, (SELECT count(*) FROM barred)
    FROM dated_requests WHERE request_kind = 'seller'
    UNION ALL
    SELECT batch_id, request_kind,
           performer_ids[1] IN (FROM musicians) AND event_ids[1] IN (FROM understaffed),
           (SELECT count(*) FROM performance
            WHERE performer_id IN (FROM musicians) AND event_id IN (FROM understaffed))
    FROM judged_performances WHERE reason IS NULL)
SELECT batch_id, request_kind, baseline, count(*) AS num_requests,
       count(*) FILTER (violates) + if(baseline = 'stored', max(old), 0) AS violations_after,
       violations_after = 0 AS accepted
FROM (SELECT *, unnest(['stored', 'cleaned']) AS baseline FROM loadable)
GROUP BY batch_id, request_kind, baseline
