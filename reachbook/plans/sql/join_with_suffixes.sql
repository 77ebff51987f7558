WITH roster AS (
    SELECT * FROM import_rows
    QUALIFY row_number() OVER (PARTITION BY phone_number, id ORDER BY file_no, line_no) = 1
)
SELECT v.* RENAME (phone_number AS phone_number_x), r.* RENAME (phone_number AS phone_number_y)
FROM voice_calls v JOIN roster r ON id = msg_id
