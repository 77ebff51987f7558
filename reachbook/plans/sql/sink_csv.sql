-- CSV writes nulls and empty strings alike, as blank cells.
SELECT nullif(i.phone_number, '') AS phone_number, nullif(i.id, '') AS id,
       nullif(name, '') AS name, nullif(batch, '') AS batch, file_no, line_no
FROM import_rows i
QUALIFY row_number() OVER (PARTITION BY i.phone_number, i.id ORDER BY file_no, line_no) = 1
