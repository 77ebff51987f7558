WITH all_rows AS (
    SELECT phone_number, 'voice' AS channel, delivery_status = 'Reached' AS counts FROM voice_calls
    UNION ALL SELECT phone_number, 'sms', msg_id IN (SELECT id FROM import_rows) FROM sms_messages
    UNION ALL SELECT phone_number, 'payment', true FROM payment_events
)
SELECT phone_number,
       count(*) FILTER (channel = 'voice') AS calls,
       count(*) FILTER (channel = 'voice' AND counts) AS reached_calls,
       count(*) FILTER (channel = 'sms') AS sms_rows,
       count(*) FILTER (channel = 'sms' AND counts) AS imported_sms_rows,
       count(*) FILTER (channel = 'payment') AS payment_rows,
       CASE 0 WHEN calls THEN 'no_call' WHEN reached_calls THEN 'not_reached'
              WHEN sms_rows THEN 'no_sms' WHEN imported_sms_rows THEN 'sms_not_imported'
              WHEN payment_rows THEN 'no_payment' ELSE 'reported' END AS verdict
FROM all_rows WHERE phone_number IS NOT NULL
GROUP BY phone_number
