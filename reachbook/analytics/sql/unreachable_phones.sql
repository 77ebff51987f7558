WITH calls AS (
    SELECT *, max(sent_on) FILTER (delivery_status = 'Reached') OVER (PARTITION BY phone_number)
                  AS last_reached_on
    FROM voice_calls WHERE phone_number IS NOT NULL AND sent_on IS NOT NULL
)
SELECT phone_number, count(DISTINCT sent_on) AS missed_attempts,
       min(sent_on) AS first_missed_on, max(sent_on) AS last_missed_on, last_reached_on
FROM calls WHERE last_reached_on IS NULL OR sent_on > last_reached_on
GROUP BY phone_number, last_reached_on
HAVING missed_attempts >= 3
