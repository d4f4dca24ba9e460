WITH incident AS (
    SELECT DISTINCT incident_id, incident_type_id, reported_at FROM incident_log
), incident_ticket AS (
    SELECT incident_id, ticket_id FROM incident_log WHERE ticket_id IS NOT NULL
), model AS (
    SELECT unnest([
        'performer', 'live_event', 'performance', 'gig', 'ticket_seller', 'event_seller',
        'patron', 'ticket_order', 'ticket', 'incident', 'incident_ticket', 'performer_type',
        'stage', 'fee', 'gender', 'staff_role', 'incident_type'
    ]) AS table_name
), kept AS (
    SELECT code_kind AS table_name, code_id AS id, code_name IS NULL AS incomplete FROM code_list
    UNION ALL SELECT 'performer', performer_id,
        performer_type_id IS NULL OR performer_name IS NULL
    FROM performer
    UNION ALL SELECT 'live_event', event_id,
        event_name IS NULL OR begin_date IS NULL OR end_date IS NULL
    FROM live_event
    UNION ALL SELECT 'performance', performance_id,
        event_id IS NULL OR performer_id IS NULL OR stage_id IS NULL OR start_us IS NULL
        OR end_us IS NULL
    FROM performance
    UNION ALL SELECT 'gig', gig_id,
        event_id IS NULL OR role_id IS NULL
    FROM gig
    UNION ALL SELECT 'ticket_seller', ticket_seller_id,
        ticket_seller_name IS NULL OR ticket_seller_country IS NULL
    FROM ticket_seller
    UNION ALL SELECT 'event_seller', event_seller_id,
        ticket_seller_id IS NULL OR event_id IS NULL
    FROM event_seller
    UNION ALL SELECT 'patron', cust_id,
        cust_fname IS NULL OR cust_lname IS NULL OR cust_dob IS NULL OR gender_id IS NULL
    FROM patron
    UNION ALL SELECT 'ticket_order', order_id,
        cust_id IS NULL OR fee_id IS NULL OR ordered_at IS NULL
    FROM ticket_order
    UNION ALL SELECT 'ticket', ticket_id,
        order_id IS NULL OR event_seller_id IS NULL OR issued_at IS NULL
    FROM ticket
    UNION ALL SELECT 'incident', incident_id,
        incident_type_id IS NULL OR reported_at IS NULL
    FROM incident
    UNION ALL SELECT 'incident_ticket', incident_id,
        ticket_id IS NULL
    FROM incident_ticket
)
SELECT table_name, count(id) AS num_rows, count(DISTINCT id) AS num_keys,
       count(*) FILTER (incomplete) AS num_incomplete
FROM model LEFT JOIN kept USING (table_name)
GROUP BY table_name
