WITH calls AS (
    SELECT * FROM voice_calls WHERE delivery_status = 'Reached'
    QUALIFY row_number() OVER (
        PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST, row_no
    ) = 1
), unpaid AS (
    SELECT phone_number, count(*) FILTER (status = 'clicked') AS link_clicks,
           first(amount ORDER BY row_no) AS asked
    FROM payment_events
    GROUP BY phone_number, url
    HAVING link_clicks > 0 AND count(*) FILTER (status = 'payment_successful') = 0
), names AS (
    SELECT * FROM import_rows WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY file_no, line_no) = 1
)
SELECT phone_number, tag1, language, name,
       count(*) AS open_links, sum(link_clicks)::BIGINT AS clicks,
       coalesce(sum(asked), 0) AS open_amount,
       row_number() OVER (PARTITION BY tag1 ORDER BY open_amount DESC, phone_number) AS priority
FROM unpaid JOIN calls USING (phone_number) LEFT JOIN names USING (phone_number)
GROUP BY phone_number, tag1, language, name
