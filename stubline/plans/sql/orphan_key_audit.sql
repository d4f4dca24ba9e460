WITH children AS (
    SELECT 'performer' AS table_name, 'performer_type_id' AS column_name,
           list(performer_type_id) AS ids FROM performer
    UNION ALL SELECT 'performance', 'event_id', list(event_id) FROM performance
    UNION ALL SELECT 'performance', 'performer_id', list(performer_id) FROM performance
    UNION ALL SELECT 'performance', 'stage_id', list(stage_id) FROM performance
    UNION ALL SELECT 'gig', 'event_id', list(event_id) FROM gig
    UNION ALL SELECT 'gig', 'role_id', list(role_id) FROM gig
    UNION ALL SELECT 'event_seller', 'ticket_seller_id', list(ticket_seller_id) FROM event_seller
    UNION ALL SELECT 'event_seller', 'event_id', list(event_id) FROM event_seller
    UNION ALL SELECT 'patron', 'gender_id', list(gender_id) FROM patron
    UNION ALL SELECT 'ticket_order', 'cust_id', list(cust_id) FROM ticket_order
    UNION ALL SELECT 'ticket_order', 'fee_id', list(fee_id) FROM ticket_order
    UNION ALL SELECT 'ticket', 'order_id', list(order_id) FROM ticket
    UNION ALL SELECT 'ticket', 'event_seller_id', list(event_seller_id) FROM ticket
    UNION ALL SELECT 'incident_log', 'incident_type_id', list(incident_type_id) FROM incident_log
    UNION ALL SELECT 'incident_log', 'ticket_id', list(ticket_id) FROM incident_log
), parents AS (
    SELECT replace(code_kind, 'staff_role', 'role') || '_id' AS column_name, code_id AS id
    FROM code_list
    WHERE code_kind IN ('performer_type', 'stage', 'fee', 'gender', 'staff_role', 'incident_type')
    UNION ALL SELECT 'event_id', event_id FROM live_event
    UNION ALL SELECT 'performer_id', performer_id FROM performer
    UNION ALL SELECT 'ticket_seller_id', ticket_seller_id FROM ticket_seller
    UNION ALL SELECT 'cust_id', cust_id FROM patron
    UNION ALL SELECT 'order_id', order_id FROM ticket_order
    UNION ALL SELECT 'event_seller_id', event_seller_id FROM event_seller
    UNION ALL SELECT 'ticket_id', ticket_id FROM ticket
), dangling AS (
    SELECT table_name, column_name, count(id) AS num_orphan, count(DISTINCT id) AS num_orphan_ids
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM children)
    ANTI JOIN parents USING (column_name, id)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(ids), 0) AS num_rows,
       coalesce(len(ids) - list_count(ids), 0) AS num_null,
       coalesce(num_orphan, 0) AS num_orphan, coalesce(num_orphan_ids, 0) AS num_orphan_ids
FROM children LEFT JOIN dangling USING (table_name, column_name)
