WITH ids AS (
    SELECT id, count(*) FILTER (sent) AS sms_rows, count(*) FILTER (NOT sent) AS listings,
           count(DISTINCT phone_number) AS phones
    FROM (SELECT msg_id AS id, phone_number, true AS sent FROM sms_messages
          UNION ALL SELECT id, phone_number, false FROM import_rows)
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT *,
       CASE WHEN listings = 0 THEN 'not_imported'
            WHEN sms_rows = 0 AND id IN (SELECT msg_id FROM voice_calls) THEN 'call_id'
            WHEN sms_rows = 0 THEN 'never_sent'
            WHEN phones > 1 THEN 'phone_conflict'
            ELSE 'matched' END AS verdict
FROM ids
