WITH keyed AS (
    SELECT code_kind AS lookup_name, code_id AS id, [code_name] AS parts
    FROM code_list WHERE code_kind IN ('performer_type', 'stage')
    UNION ALL SELECT 'performer', performer_id, [performer_name] FROM performer
    UNION ALL SELECT 'event', event_id, [event_name] FROM live_event
    UNION ALL SELECT 'event_dates', event_id, [event_name, begin_date::TEXT, end_date::TEXT]
    FROM live_event
    UNION ALL SELECT 'seller', ticket_seller_id, [ticket_seller_name, ticket_seller_country]
    FROM ticket_seller
)
SELECT lookup_name, min(id) AS first_id, count(*) AS num_rows, list(id ORDER BY id) AS all_ids,
       count(DISTINCT parts) AS num_spellings
FROM keyed WHERE list_count(parts) = len(parts)
GROUP BY lookup_name, list_transform(parts, lambda part: lower(rtrim(part, ' ')))
HAVING count(*) > 1
