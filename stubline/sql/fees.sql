SELECT code_id AS fee_id, code_name AS fee_name FROM code_list WHERE code_kind = 'fee'
