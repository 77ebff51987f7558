WITH calls AS (
    SELECT * FROM voice_calls WHERE delivery_status = 'Reached'
    QUALIFY row_number() OVER (
        PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST, row_no
    ) = 1
), events AS (
    SELECT *,
           count(*) FILTER (status IN ('clicked', 'payment_successful')) OVER link AS clicks,
           first_value(status) OVER (link ORDER BY row_no DESC) AS last_status
    FROM payment_events
    WINDOW link AS (PARTITION BY phone_number, url)
), phones AS (
    SELECT response_value,
           CASE WHEN bool_or(last_status = 'payment_successful') THEN 'paid'
                WHEN bool_or(last_status = 'payment_failed') THEN 'failed'
                WHEN max(clicks) > 0 THEN 'clicked'
                WHEN count(events.row_no) > 0 THEN 'unopened'
                ELSE 'no_link' END AS class
    FROM calls LEFT JOIN events USING (phone_number)
    WHERE phone_number IS NOT NULL
    GROUP BY phone_number, response_value
)
SELECT response_value, count(*) AS phones,
       count(*) FILTER (class = 'paid') AS paid,
       count(*) FILTER (class = 'failed') AS failed,
       count(*) FILTER (class = 'clicked') AS clicked,
       count(*) FILTER (class = 'unopened') AS unopened,
       count(*) FILTER (class = 'no_link') AS no_link
FROM phones
GROUP BY response_value
