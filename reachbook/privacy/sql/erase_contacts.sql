WITH stacked AS (
    SELECT 'voice_calls' AS table_name, row_no AS position, NULL::BIGINT AS line_no, phone_number,
           msg_id
    FROM voice_calls
    UNION ALL SELECT 'sms_messages', row_no, NULL, phone_number, msg_id FROM sms_messages
    UNION ALL SELECT 'payment_events', row_no, NULL, phone_number, NULL FROM payment_events
    UNION ALL SELECT 'import_rows', file_no, line_no, phone_number, id FROM import_rows
), numbered AS (
    SELECT *, ltrim(regexp_replace(trim(phone_number, ' '), '\.0\z|[^0-9]', '', 'g'), '0') AS number
    FROM stacked
), requested AS (
    SELECT number
    FROM numbered JOIN voice_calls ON table_name = 'voice_calls' AND position = row_no
    WHERE response_value = '9' AND number NOT IN ('', '999000000000')
), marked AS (
    SELECT *, coalesce(number IN (FROM requested), false) AS by_number FROM numbered
)
SELECT table_name, position, line_no, if(by_number, 'number', 'id') AS reason
FROM marked
WHERE by_number OR table_name = 'import_rows' AND msg_id IN (
    SELECT msg_id FROM marked WHERE by_number AND table_name != 'import_rows'
)
