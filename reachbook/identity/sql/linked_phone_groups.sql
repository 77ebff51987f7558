WITH RECURSIVE pairs AS (
    SELECT phone_number, msg_id AS id FROM sms_messages WHERE phone_number IS NOT NULL
    UNION SELECT phone_number, id FROM import_rows WHERE phone_number IS NOT NULL
), links AS (
    SELECT DISTINCT a.phone_number AS here, b.phone_number AS there
    FROM pairs a JOIN pairs b USING (id)
), reachable AS (
    SELECT phone_number, phone_number AS here FROM pairs
    UNION SELECT phone_number, there FROM reachable JOIN links USING (here)
)
SELECT phone_number, min(here) AS group_phone, count(*) AS group_size
FROM reachable
GROUP BY phone_number
