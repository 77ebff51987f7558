WITH messages AS (
    SELECT *, 'voice' AS channel FROM voice_calls
    UNION ALL BY NAME
    SELECT *, 'sms' AS channel FROM sms_messages
), campaigns AS (
    SELECT channel, tag1,
           count(*) FILTER (sent_on IS NULL OR requested_on IS NULL) AS untimed,
           count(*) FILTER (sent_on < requested_on) AS early,
           count(*) FILTER (sent_on >= requested_on) AS timed,
           list_sort(list((epoch_us(sent_on) - epoch_us(requested_on)) // 1000000)
                     FILTER (sent_on >= requested_on)) AS delays
    FROM messages
    GROUP BY channel, tag1
)
SELECT * EXCLUDE (delays),
       delays[(timed * 50 + 99) // 100] AS p50_seconds,
       delays[(timed * 90 + 99) // 100] AS p90_seconds,
       delays[(timed * 99 + 99) // 100] AS p99_seconds,
       delays[timed] AS max_seconds
FROM campaigns
