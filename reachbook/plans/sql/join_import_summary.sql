WITH roster AS (
    SELECT * FROM import_rows
    QUALIFY row_number() OVER (PARTITION BY phone_number, id ORDER BY file_no, line_no) = 1
)
SELECT row_no, s.phone_number AS phone_number_x, msg_id, sent_on, delivery_status,
       file_no, line_no, r.phone_number AS phone_number_y, id, name
FROM sms_messages s JOIN roster r ON id = msg_id
