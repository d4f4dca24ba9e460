SELECT code_id FROM code_list
WHERE code_kind = 'performer_type' AND lower(rtrim(code_name, ' ')) IN ('musician', 'singer')
