SELECT code_id FROM code_list
WHERE code_kind = 'staff_role' AND lower(rtrim(code_name, ' ')) = 'security'
