SELECT code_id FROM code_list
WHERE code_kind = 'incident_type' AND lower(rtrim(code_name, ' ')) = 'injury'
