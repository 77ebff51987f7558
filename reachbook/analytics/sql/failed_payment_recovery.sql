WITH failed AS (
    SELECT phone_number, url, count(*) AS failures, min(row_no) AS first_failure_row_no
    FROM payment_events WHERE status = 'payment_failed' AND phone_number IS NOT NULL
    GROUP BY phone_number, url
)
SELECT f.*,
       CASE WHEN s.row_no IS NULL THEN 'none'
            WHEN s.url IS NOT DISTINCT FROM f.url THEN 'same_link'
            ELSE 'other_link' END AS recovery,
       s.row_no AS recovery_row_no, s.payment_amount AS recovered_amount
FROM failed f LEFT JOIN payment_events s
  ON s.phone_number = f.phone_number AND s.row_no > f.first_failure_row_no
 AND s.status = 'payment_successful'
QUALIFY row_number() OVER (
    PARTITION BY f.phone_number, f.url ORDER BY s.url IS DISTINCT FROM f.url, s.row_no
) = 1
