SELECT 'code_list' AS table_name, count(*) AS num_rows FROM code_list
UNION ALL SELECT 'performer', count(*) FROM performer
UNION ALL SELECT 'live_event', count(*) FROM live_event
UNION ALL SELECT 'performance', count(*) FROM performance
UNION ALL SELECT 'gig', count(*) FROM gig
UNION ALL SELECT 'ticket_seller', count(*) FROM ticket_seller
UNION ALL SELECT 'event_seller', count(*) FROM event_seller
UNION ALL SELECT 'patron', count(*) FROM patron
UNION ALL SELECT 'ticket_order', count(*) FROM ticket_order
UNION ALL SELECT 'ticket', count(*) FROM ticket
UNION ALL SELECT 'incident_log', count(*) FROM incident_log
UNION ALL SELECT 'load_request', count(*) FROM load_request
