WITH messages AS (
    SELECT *, 'voice' AS channel FROM voice_calls
    UNION ALL BY NAME
    SELECT *, 'sms' AS channel FROM sms_messages
), judged AS (
    SELECT channel, sent_on::DATE AS sent_date,
           row_number() OVER (
               PARTITION BY channel, phone_number, msg_id, language, requested_on, sent_on,
                            delivery_status, duration, response_value, tag1, tag2, tag3, tag4, tag5
               ORDER BY row_no
           ) > 1 AS repeated,
           (epoch_us(max(sent_on) OVER (PARTITION BY channel ORDER BY row_no)) - epoch_us(sent_on))
               // 1000000 AS lateness
    FROM messages
)
SELECT channel, sent_date, count(*) AS listed_rows, count(*) FILTER (repeated) AS repeated_rows,
       count(*) FILTER (lateness > 0) AS late_rows, max(lateness) AS max_late_seconds
FROM judged
GROUP BY channel, sent_date
