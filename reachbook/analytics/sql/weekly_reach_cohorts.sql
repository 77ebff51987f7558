WITH cohorts AS (
    SELECT phone_number, date_trunc('week', min(sent_on))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM voice_calls WHERE delivery_status = 'Reached' AND phone_number IS NOT NULL
    GROUP BY phone_number
)
SELECT cohort_week, ((sent_on::DATE - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(DISTINCT phone_number) AS called_phones,
       count(DISTINCT phone_number) FILTER (delivery_status = 'Reached') AS reached_phones
FROM voice_calls JOIN cohorts USING (phone_number)
WHERE sent_on >= cohort_week
GROUP BY ALL
