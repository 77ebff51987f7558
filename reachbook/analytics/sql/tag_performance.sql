WITH link_ends AS (
    SELECT * FROM payment_events
    QUALIFY row_number() OVER (PARTITION BY phone_number, url ORDER BY row_no DESC) = 1
), tagged AS (
    SELECT *,
           phone_number IN (SELECT phone_number FROM link_ends
                            WHERE status = 'payment_successful') AS paid
    FROM voice_calls UNPIVOT (tag_value FOR tag_name IN (tag1, tag2, tag3, tag4, tag5))
)
SELECT tag_name, tag_value,
       count(*) AS calls,
       count(*) FILTER (delivery_status = 'Reached') AS reached_calls,
       count(DISTINCT phone_number) FILTER (delivery_status = 'Reached') AS reached_phones,
       count(DISTINCT phone_number) FILTER (delivery_status = 'Reached' AND paid) AS paid_phones,
       paid_phones / nullif(reached_phones, 0) AS paid_rate
FROM tagged
GROUP BY tag_name, tag_value
