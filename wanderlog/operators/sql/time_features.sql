SELECT id, CAST(dayofweek(datetime) AS INTEGER) AS day_of_week,
       CAST(hour(datetime) AS INTEGER) AS hour_of_day,
       CASE WHEN hour(datetime) BETWEEN 7 AND 11 THEN 'Morning'
            WHEN hour(datetime) BETWEEN 12 AND 14 THEN 'Lunch'
            WHEN hour(datetime) BETWEEN 15 AND 18 THEN 'Afternoon'
            WHEN hour(datetime) BETWEEN 19 AND 23 THEN 'Evening'
            ELSE 'Night' END AS time_of_day
FROM raw_history
