WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY tag1) AS audience
    FROM (SELECT tag1, phone_number FROM voice_calls
          UNION SELECT tag1, phone_number FROM sms_messages)
    WHERE phone_number IS NOT NULL
)
SELECT a.tag1 AS campaign_a, b.tag1 AS campaign_b, a.audience AS phones_a, b.audience AS phones_b,
       count(*) AS shared_phones, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b ON a.phone_number = b.phone_number AND a.tag1 < b.tag1
GROUP BY a.tag1, b.tag1, a.audience, b.audience
