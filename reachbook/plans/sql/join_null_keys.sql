SELECT v.phone_number,
       COLUMNS(v.* EXCLUDE (phone_number, duration, response_value)) AS '\0_x',
       v.duration, v.response_value,
       COLUMNS(s.* EXCLUDE (phone_number)) AS '\0_y'
FROM voice_calls v JOIN sms_messages s ON s.phone_number IS NOT DISTINCT FROM v.phone_number
WHERE v.delivery_status = 'Reached'
