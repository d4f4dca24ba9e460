-- uses: ticket_requests, judged_performances, music_types, orchestra_types, vip_fees
WITH tickets AS (
    SELECT unnest([false, true]) AS loaded, order_id, event_seller_id FROM ticket
    UNION ALL
    SELECT true, order_id, event_seller_id FROM ticket_requests
    SEMI JOIN ticket_order USING (order_id) SEMI JOIN event_seller USING (event_seller_id)),
sales AS (FROM tickets JOIN event_seller USING (event_seller_id) JOIN live_event USING (event_id)),
played AS (
    FROM (SELECT unnest([false, true]) AS loaded, event_id, performer_id, start_us, end_us
          FROM performance
          UNION ALL
          SELECT true, event_ids[1], performer_ids[1], start_us, end_us
          FROM judged_performances WHERE reason IS NULL)
    JOIN live_event USING (event_id) JOIN performer USING (performer_id)),
totals AS (
    SELECT loaded, performer_id, count(*) AS sold
    FROM played JOIN sales USING (loaded, event_id) GROUP BY ALL),
readings(metric, if_none, loaded, entity_id, reading) AS (
    SELECT 'performer_tickets', NULL, * FROM totals
    UNION ALL
    SELECT 'performer_rank', NULL, loaded, performer_id,
           rank() OVER (PARTITION BY loaded ORDER BY sold DESC) FROM totals
    UNION ALL
    SELECT 'music_count', 0, loaded, performer_id, count(*) FROM played
    WHERE performer_type_id IN (FROM music_types) GROUP BY ALL
    UNION ALL
    SELECT 'vip_tickets', 0, loaded, event_id, count(*) FROM sales JOIN ticket_order USING (order_id)
    WHERE fee_id IN (FROM vip_fees) GROUP BY ALL
    UNION ALL
    SELECT 'orchestra_minutes', NULL, loaded, event_id,
           CAST(sum(floor(end_us / 60e6) - floor(start_us / 60e6)) AS BIGINT) FROM played
    WHERE performer_type_id IN (FROM orchestra_types) GROUP BY ALL)
SELECT metric, entity_id,
       coalesce(max(reading) FILTER (NOT loaded), if_none) AS value_before,
       coalesce(max(reading) FILTER (loaded), if_none) AS value_after
FROM readings GROUP BY metric, entity_id, if_none
HAVING value_before IS DISTINCT FROM value_after
