WITH calls AS (
    SELECT * FROM voice_calls WHERE delivery_status = 'Reached'
    QUALIFY row_number() OVER (
        PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST, row_no
    ) = 1
), link_ends AS (
    SELECT * FROM payment_events
    QUALIFY row_number() OVER (PARTITION BY phone_number, url ORDER BY row_no DESC) = 1
)
SELECT calls.row_no IS NOT NULL AS attributed, tag1,
       count(*) AS paid_links,
       count(DISTINCT phone_number) AS payers,
       count(*) - count(payment_amount) AS unknown_amounts,
       coalesce(sum(payment_amount), 0) AS collected
FROM link_ends LEFT JOIN calls USING (phone_number)
WHERE status = 'payment_successful'
GROUP BY ALL
