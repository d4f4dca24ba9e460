SELECT code_id AS incident_type_id, code_name AS incident_type_name
FROM code_list WHERE code_kind = 'incident_type'
