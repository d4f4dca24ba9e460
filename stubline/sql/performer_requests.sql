SELECT *,
       ARRAY(SELECT code_id FROM code_list WHERE code_kind = 'performer_type'
             AND lower(rtrim(code_name, ' ')) = lower(rtrim(r.performer_type_name, ' ')))
           AS type_ids
FROM (SELECT DISTINCT * FROM load_request WHERE request_kind = 'performer') r
