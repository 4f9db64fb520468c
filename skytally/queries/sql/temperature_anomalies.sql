WITH centred AS (
    SELECT *, median(temperature) OVER (PARTITION BY location_name, month_no) AS median_temp
    FROM {{_located}} WHERE temperature IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY location_name, month_no) >= 24
)
SELECT load_seq, location_name, api_timestamp, temperature, median_temp,
    median(abs(temperature - median_temp)) OVER (PARTITION BY location_name, month_no) AS mad,
    (temperature - median_temp) / (1.4826 * mad) AS score
FROM centred
QUALIFY mad > 0 AND abs(score) > 3.5
