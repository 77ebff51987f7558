SELECT isodow(sent_on)::INTEGER AS weekday, hour(sent_on)::INTEGER AS hour_of_day,
       count(*) AS calls,
       count(*) FILTER (delivery_status = 'Reached') AS reached_calls,
       reached_calls / calls AS reach_rate,
       avg(duration) FILTER (delivery_status = 'Reached' AND duration >= 0) AS mean_duration
FROM voice_calls WHERE sent_on IS NOT NULL
GROUP BY weekday, hour_of_day
