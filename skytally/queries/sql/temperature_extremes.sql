SELECT weather_date, extreme, location_name, avg_temp
FROM (SELECT *, unnest(['hottest', 'coldest']) AS extreme, unnest([-1, 1]) AS sign FROM {{location_avg_temp}})
WHERE avg_temp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY weather_date, extreme ORDER BY sign * round(avg_temp, 9), location_name NULLS LAST
) = 1
