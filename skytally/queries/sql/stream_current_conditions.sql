SELECT location_name, load_seq, api_timestamp, weather_main, temperature, humidity, wind_speed
FROM {{_located}}
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY api_timestamp DESC, load_seq DESC) = 1
