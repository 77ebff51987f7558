WITH calls AS (
    SELECT * FROM voice_calls WHERE delivery_status = 'Reached'
    QUALIFY row_number() OVER (
        PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST, row_no
    ) = 1
), texts AS (
    SELECT s.*, i.name FROM sms_messages s JOIN import_rows i ON i.id = s.msg_id
    QUALIFY row_number() OVER (PARTITION BY s.phone_number ORDER BY row_no, file_no, line_no) = 1
)
SELECT p.row_no, phone_number, p.url, p.status, p.payment_amount,
       v.row_no AS call_row_no, v.sent_on, v.tag1, v.response_value,
       s.row_no AS sms_row_no, s.delivery_status AS sms_status, s.name
FROM payment_events p JOIN calls v USING (phone_number) JOIN texts s USING (phone_number)
