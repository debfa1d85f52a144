md5('42:' || row_id), row_id
