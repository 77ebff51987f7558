WITH used AS (
    SELECT phone_number,
           ltrim(regexp_replace(regexp_replace(trim(phone_number, ' '), '\.0$', ''),
                                '[^0-9]', '', 'g'), '0') AS digits,
           count(*) AS uses
    FROM (SELECT phone_number FROM voice_calls
          UNION ALL SELECT phone_number FROM sms_messages
          UNION ALL SELECT phone_number FROM payment_events
          UNION ALL SELECT phone_number FROM import_rows)
    GROUP BY phone_number
)
SELECT *, count(*) OVER number AS spellings,
       first_value(phone_number) OVER (number ORDER BY uses DESC, phone_number) AS preferred
FROM used WHERE digits != ''
WINDOW number AS (PARTITION BY digits)
QUALIFY spellings > 1
