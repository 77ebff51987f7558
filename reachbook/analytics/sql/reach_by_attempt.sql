WITH attempts AS (
    SELECT phone_number, tag1, count(*) FILTER (delivery_status = 'Reached') > 0 AS answered,
           row_number() OVER (PARTITION BY phone_number, tag1 ORDER BY sent_on) AS attempt_no
    FROM voice_calls WHERE phone_number IS NOT NULL AND sent_on IS NOT NULL
    GROUP BY phone_number, tag1, sent_on
), until_answered AS (
    SELECT * FROM attempts
    QUALIFY (attempt_no > min(attempt_no) FILTER (answered) OVER (PARTITION BY phone_number, tag1))
        IS NOT TRUE
)
SELECT attempt_no, count(*) AS tried, count(*) FILTER (answered) AS reached,
       reached / tried AS reach_rate,
       sum(reached) OVER (ORDER BY attempt_no) / max(tried) OVER () AS cumulative_rate
FROM until_answered
GROUP BY attempt_no
