SELECT phone_number, id, name, batch, file_no, line_no
FROM import_rows
QUALIFY row_number() OVER (PARTITION BY phone_number, id ORDER BY file_no, line_no) = 1
