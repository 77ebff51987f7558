WITH messages AS (
    SELECT *, 'voice' AS channel FROM voice_calls
    UNION ALL BY NAME
    SELECT *, 'sms' AS channel FROM sms_messages
), days AS (
    SELECT channel, tag1, sent_on::DATE AS sent_date, count(*) AS attempts,
           count(*) FILTER (delivery_status = if(channel = 'voice', 'Reached', 'Delivered'))
               AS delivered
    FROM messages WHERE sent_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(attempts) OVER week)::BIGINT AS attempts_7d,
       sum(delivered) OVER week / sum(attempts) OVER week AS rate_7d
FROM days
WINDOW week AS (PARTITION BY channel, tag1 ORDER BY sent_date RANGE INTERVAL 6 DAYS PRECEDING)
