SELECT phone_number, url,
       count(*) FILTER (status = 'payment_successful') AS successes,
       first(amount ORDER BY row_no) AS asked,
       last(payment_amount ORDER BY row_no) FILTER (status = 'payment_successful') AS paid,
       paid::DECIMAL(38, 2) - asked AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'exact'
            WHEN difference < 0 THEN 'short' ELSE 'over' END AS verdict
FROM payment_events
GROUP BY phone_number, url
HAVING successes > 0
