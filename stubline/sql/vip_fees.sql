SELECT code_id FROM code_list
WHERE code_kind = 'fee' AND lower(rtrim(code_name, ' ')) IN ('vip', 'vvip')
