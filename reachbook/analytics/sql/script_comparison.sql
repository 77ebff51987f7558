WITH calls AS (
    SELECT * FROM voice_calls WHERE delivery_status = 'Reached'
    QUALIFY row_number() OVER (
        PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST, row_no
    ) = 1
), payers AS (
    SELECT phone_number FROM payment_events
    GROUP BY phone_number, url
    HAVING last(status ORDER BY row_no) = 'payment_successful'
), scripts AS (
    SELECT tag1, tag4, count(*) AS phones,
           count(*) FILTER (phone_number IN (FROM payers)) AS paid_phones,
           nullif(sum(phones) OVER campaign - phones, 0) AS other_phones,
           sum(paid_phones) OVER campaign - paid_phones AS other_paid,
           sum(paid_phones) OVER campaign / sum(phones) OVER campaign AS pooled
    FROM calls WHERE phone_number IS NOT NULL AND tag1 IS NOT NULL AND tag4 IS NOT NULL
    GROUP BY tag1, tag4
    WINDOW campaign AS (PARTITION BY tag1)
)
SELECT tag1, tag4, phones, paid_phones,
       paid_phones / phones AS paid_rate,
       other_paid / other_phones AS others_paid_rate,
       (paid_rate - others_paid_rate)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / phones + 1 / other_phones)), 0) AS z_score
FROM scripts
