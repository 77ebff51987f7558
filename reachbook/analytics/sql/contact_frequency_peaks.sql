WITH touched AS (
    SELECT phone_number, sent_on, 'voice' AS channel FROM voice_calls
    UNION SELECT phone_number, sent_on, 'sms' FROM sms_messages
), loads AS (
    SELECT t.phone_number, t.sent_on, t.channel, count(*) AS in_week
    FROM touched t JOIN touched earlier
      ON earlier.phone_number = t.phone_number
     AND earlier.sent_on <= t.sent_on AND earlier.sent_on > t.sent_on - INTERVAL 168 HOURS
    GROUP BY ALL
)
SELECT phone_number, count(*) AS touches, max(in_week) AS peak_touches,
       first(sent_on ORDER BY in_week DESC, sent_on) AS peak_end
FROM loads
GROUP BY phone_number
