SELECT *,
       CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN epoch_us(TRY_CAST(start_time AS TIME)) END AS start_us,
       CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN epoch_us(TRY_CAST(end_time AS TIME)) END AS end_us,
       ARRAY(SELECT event_id FROM live_event e
             WHERE lower(rtrim(e.event_name, ' ')) = lower(rtrim(r.event_name, ' '))) AS event_ids,
       ARRAY(SELECT performer_id FROM performer p
             WHERE lower(rtrim(p.performer_name, ' ')) = lower(rtrim(r.performer_name, ' ')))
           AS performer_ids,
       ARRAY(SELECT code_id FROM code_list WHERE code_kind = 'stage'
             AND lower(rtrim(code_name, ' ')) = lower(rtrim(r.stage_name, ' '))) AS stage_ids
FROM (SELECT DISTINCT * FROM load_request WHERE request_kind = 'performance') r
