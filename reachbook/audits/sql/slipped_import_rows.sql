WITH numbers AS (
    SELECT phone_number,
           nullif(ltrim(regexp_replace(regexp_replace(trim(phone_number, ' '), '\.0$', ''),
                                       '[^0-9]', '', 'g'), '0'), '') AS digits
    FROM (SELECT phone_number FROM sms_messages UNION SELECT phone_number FROM import_rows)
), sent AS (
    SELECT msg_id AS id, first(digits ORDER BY row_no) AS texted
    FROM sms_messages JOIN numbers USING (phone_number)
    WHERE digits IS NOT NULL
    GROUP BY msg_id
), compared AS (
    SELECT file_no, line_no, id, phone_number, texted, direction, digits != texted AS wrong,
           digits = lag(texted) OVER (
               PARTITION BY file_no, direction ORDER BY direction * line_no
           ) AS borrowed
    FROM import_rows LEFT JOIN numbers USING (phone_number) LEFT JOIN sent USING (id),
         (VALUES (1), (-1)) AS directions (direction)
), stretches AS (
    SELECT *, NOT coalesce(borrowed, wrong, true) AS against,
           count(*) FILTER (against) OVER (
               PARTITION BY file_no, direction ORDER BY line_no
           ) AS stretch
    FROM compared
)
SELECT DISTINCT file_no, line_no, id, phone_number, texted
FROM stretches
WHERE NOT against AND wrong IS NOT FALSE
WINDOW whole AS (PARTITION BY file_no, direction, stretch)
QUALIFY (borrowed OR wrong) AND bool_or(borrowed AND wrong) OVER whole
     OR line_no BETWEEN min(line_no) FILTER (borrowed AND wrong) OVER whole
                    AND max(line_no) FILTER (borrowed AND wrong) OVER whole
