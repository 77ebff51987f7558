-- The report by its definition: join everything, then keep the best row per phone and amount.
WITH events AS (
    SELECT *,
           count(*) FILTER (status IN ('clicked', 'payment_successful')) OVER link AS clicks,
           first_value(status) OVER (link ORDER BY row_no DESC) AS last_status
    FROM payment_events
    WINDOW link AS (PARTITION BY phone_number, url)
)
SELECT v.phone_number, i.name, v.language, v.requested_on, v.sent_on, v.delivery_status,
       v.duration, v.response_value, v.tag1, v.tag2, v.tag3, v.tag4, v.tag5,
       s.delivery_status AS sms_status,
       if(p.clicks > 0, p.clicks::VARCHAR, '#N/A') AS clicked,
       if(p.last_status = 'payment_successful', 'Success', '#N/A') AS payment_success,
       if(p.last_status = 'payment_failed', 'Failed', '#N/A') AS payment_failed,
       coalesce(if(p.clicks > 0, p.payment_amount::VARCHAR, NULL), '#N/A') AS payment_amount
FROM voice_calls v
JOIN sms_messages s ON s.phone_number = v.phone_number
JOIN events p ON p.phone_number = v.phone_number
JOIN import_rows i ON i.id = s.msg_id
WHERE v.delivery_status = 'Reached'
QUALIFY row_number() OVER (
    PARTITION BY v.phone_number, if(p.clicks > 0, p.payment_amount, NULL)
    ORDER BY v.sent_on DESC NULLS LAST, v.row_no, s.row_no, p.row_no, i.file_no, i.line_no
) = 1
