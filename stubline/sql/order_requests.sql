SELECT DISTINCT * FROM load_request WHERE request_kind = 'order'
