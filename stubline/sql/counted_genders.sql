SELECT code_id FROM code_list
WHERE code_kind = 'gender' AND lower(rtrim(code_name, ' ')) NOT IN ('male', 'female')
