WITH steps AS (
    SELECT phone_number, url, status AS from_status,
           lead(status) OVER (PARTITION BY phone_number, url ORDER BY row_no) AS to_status
    FROM payment_events WHERE status IS NOT NULL
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT (phone_number, url)) AS links,
       moves / sum(moves) OVER (PARTITION BY from_status) AS share
FROM steps
GROUP BY from_status, to_status
