WITH calls AS (
    SELECT * FROM voice_calls WHERE delivery_status = 'Reached'
    QUALIFY row_number() OVER (
        PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST, row_no
    ) = 1
), texts AS (
    SELECT * FROM sms_messages WHERE msg_id IN (SELECT id FROM import_rows)
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY row_no) = 1
), events AS (
    SELECT *,
           count(*) FILTER (status IN ('clicked', 'payment_successful')) OVER link AS clicks,
           first_value(status) OVER (link ORDER BY row_no DESC) AS last_status
    FROM payment_events
    WINDOW link AS (PARTITION BY phone_number, url)
), report AS (
    SELECT *, if(clicks > 0, payment_amount, NULL) AS shown FROM events
    QUALIFY row_number() OVER (PARTITION BY phone_number, shown ORDER BY row_no) = 1
)
SELECT v.language, s.delivery_status AS sms_status,
       count(*) AS report_rows,
       count(DISTINCT phone_number) AS phones,
       count(*) FILTER (clicks > 0) AS clicked_rows,
       count(*) FILTER (last_status = 'payment_successful') AS success_rows,
       count(*) FILTER (last_status = 'payment_failed') AS failed_rows,
       coalesce(sum(shown) FILTER (last_status = 'payment_successful'), 0) AS success_amount
FROM report JOIN calls v USING (phone_number) JOIN texts s USING (phone_number)
GROUP BY ALL
