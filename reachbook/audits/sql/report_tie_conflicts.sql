WITH roster AS (
    SELECT * FROM import_rows
    QUALIFY row_number() OVER (PARTITION BY phone_number, id ORDER BY file_no, line_no) = 1
), calls AS (
    SELECT phone_number, count(*) AS n, count(*) FILTER (place = 1) AS tied_calls
    FROM (SELECT phone_number,
                 rank() OVER (PARTITION BY phone_number ORDER BY sent_on DESC NULLS LAST) AS place
          FROM voice_calls WHERE delivery_status = 'Reached')
    GROUP BY phone_number
), pairs AS (
    SELECT s.phone_number, count(*) AS n,
           count(DISTINCT [delivery_status]) AS sms_statuses, count(DISTINCT [name]) AS names
    FROM sms_messages s JOIN roster ON id = msg_id
    GROUP BY s.phone_number
), events AS (
    SELECT *, bool_or(status IN ('clicked', 'payment_successful'))
                  OVER (PARTITION BY phone_number, url) AS clicked
    FROM payment_events
), amounts AS (
    SELECT phone_number, sum(n) AS n, count(*) FILTER (urls > 1) AS shared_amounts
    FROM (SELECT phone_number, count(*) AS n, count(DISTINCT [url]) AS urls
          FROM events GROUP BY phone_number, if(clicked, payment_amount, NULL))
    GROUP BY phone_number
)
SELECT phone_number, (amounts.n * calls.n * pairs.n)::DECIMAL(38, 0) AS combinations,
       tied_calls, sms_statuses, names, shared_amounts
FROM calls JOIN pairs USING (phone_number) JOIN amounts USING (phone_number)
