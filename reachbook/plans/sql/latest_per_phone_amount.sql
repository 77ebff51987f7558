WITH pairs AS (
    SELECT v.phone_number,
           COLUMNS(v.* EXCLUDE (phone_number, duration, response_value)) AS '\0_x',
           v.duration, v.response_value,
           COLUMNS(s.* EXCLUDE (phone_number)) AS '\0_y'
    FROM voice_calls v JOIN sms_messages s ON s.phone_number = v.phone_number
    WHERE v.delivery_status = 'Reached'
), events AS (
    SELECT *,
           count(*) FILTER (status IN ('clicked', 'payment_successful')) OVER link AS clicks,
           first_value(status) OVER (link ORDER BY row_no DESC) AS last_status
    FROM payment_events
    WINDOW link AS (PARTITION BY phone_number, url)
)
SELECT pairs.*, row_no, url, amount, status,
       coalesce(if(clicks > 0, p.payment_amount::VARCHAR, NULL), '#N/A') AS payment_amount,
       if(clicks > 0, clicks::VARCHAR, '#N/A') AS clicked,
       if(last_status = 'payment_successful', 'Success', '#N/A') AS payment_success,
       if(last_status = 'payment_failed', 'Failed', '#N/A') AS payment_failed
FROM pairs JOIN events p USING (phone_number)
QUALIFY row_number() OVER (
    PARTITION BY phone_number, if(clicks > 0, p.payment_amount, NULL)
    ORDER BY sent_on_x DESC NULLS LAST, row_no_x, row_no_y, row_no
) = 1
