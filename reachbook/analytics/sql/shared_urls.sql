WITH links AS (
    SELECT phone_number, url,
           count(*) FILTER (status IN ('clicked', 'payment_successful')) AS link_clicks,
           last(status ORDER BY row_no) AS last_status
    FROM payment_events WHERE phone_number IS NOT NULL AND url IS NOT NULL
    GROUP BY phone_number, url
)
SELECT url, count(*) AS phones, sum(link_clicks)::BIGINT AS clicks,
       count(*) FILTER (last_status = 'payment_successful') AS paid_phones,
       first(phone_number ORDER BY link_clicks DESC, phone_number) AS top_phone,
       max(link_clicks) AS top_phone_clicks
FROM links
GROUP BY url
HAVING phones >= 2
