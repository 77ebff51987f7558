WITH link_ends AS (
    SELECT * FROM payment_events
    QUALIFY row_number() OVER (PARTITION BY phone_number, url ORDER BY row_no DESC) = 1
), phones AS (
    SELECT tag1, language,
           phone_number IN (SELECT phone_number FROM voice_calls
                            WHERE delivery_status = 'Reached') AS was_reached,
           phone_number IN (SELECT s.phone_number
                            FROM sms_messages s JOIN import_rows ON id = msg_id) AS was_texted,
           phone_number IN (SELECT phone_number FROM payment_events
                            WHERE status IN ('clicked', 'payment_successful')) AS has_clicked,
           phone_number IN (SELECT phone_number FROM link_ends
                            WHERE status = 'payment_successful') AS has_paid
    FROM voice_calls WHERE phone_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST, row_no
    ) = 1
)
SELECT CASE grouping(tag1, language) WHEN 0 THEN 'language' WHEN 1 THEN 'campaign' ELSE 'total' END
           AS level,
       tag1, language,
       count(*) AS called,
       count(*) FILTER (was_reached) AS reached,
       count(*) FILTER (was_reached AND was_texted) AS texted,
       count(*) FILTER (was_reached AND was_texted AND has_clicked) AS clicked,
       count(*) FILTER (was_reached AND was_texted AND has_clicked AND has_paid) AS paid
FROM phones
GROUP BY ROLLUP (tag1, language)
