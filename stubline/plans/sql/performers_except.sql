SELECT performer_id, performer_name, code_name AS performer_type_name
FROM performer JOIN code_list ON code_id = performer_type_id AND code_kind = 'performer_type'
WHERE lower(rtrim(code_name, ' ')) NOT IN ('musician', 'singer')
