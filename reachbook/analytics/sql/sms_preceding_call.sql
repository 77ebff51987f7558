SELECT s.row_no, s.phone_number, s.sent_on,
       v.row_no AS call_row_no, v.sent_on AS call_sent_on, v.response_value,
       (epoch_us(s.sent_on) - epoch_us(v.sent_on)) // 1000000 AS gap_seconds
FROM sms_messages s LEFT JOIN voice_calls v
  ON v.phone_number = s.phone_number AND v.sent_on <= s.sent_on AND v.delivery_status = 'Reached'
QUALIFY row_number() OVER (PARTITION BY s.row_no ORDER BY v.sent_on DESC, v.row_no) = 1
