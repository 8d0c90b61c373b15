-- Weather-fact rows with humidity outside 0 to 100.
WITH checked AS (
    SELECT payload_id, location, fetched_at,
           CAST(json_extract(js, '$.hourly.time') AS VARCHAR[]) AS t,
           CAST(json_extract(js, '$.hourly.temperature_2m') AS DOUBLE[]) AS a,
           CAST(json_extract(js, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS b,
           CAST(json_extract(js, '$.hourly.precipitation') AS DOUBLE[]) AS c,
           CAST(json_extract(js, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS d
    FROM (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS js FROM weather_payloads)
),
valid AS (
    SELECT * FROM checked
    WHERE t IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
      AND len(t) = len(a) AND len(t) = len(b) AND len(t) = len(c) AND len(t) = len(d)
),
hours AS (
    SELECT payload_id, CAST(i - 1 AS BIGINT) AS hour_index, location, fetched_at,
           timezone('UTC', strptime(t[i], '%Y-%m-%dT%H:%M')) AS "timestamp",
           a[i] AS temperature_2m, b[i] AS relative_humidity_2m, c[i] AS precipitation, d[i] AS wind_speed_10m
    FROM valid, generate_series(1, len(t)) g(i)
),
raw_weather AS (
    SELECT location, "timestamp", temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m
    FROM (SELECT *, row_number() OVER (PARTITION BY location, "timestamp"
                                       ORDER BY fetched_at DESC, payload_id DESC, hour_index DESC) AS rn FROM hours)
    WHERE rn = 1
),
dim_location AS (
    SELECT CAST(('0x' || substr(md5(CAST(city AS VARCHAR)), 1, 15)) AS BIGINT) AS location_key, city, country, population, avg_income, latitude, longitude FROM locations
)
SELECT l.location_key, w."timestamp", w.temperature_2m, w.relative_humidity_2m, w.precipitation, w.wind_speed_10m FROM raw_weather w JOIN dim_location l ON w.location = l.city WHERE w.relative_humidity_2m < 0 OR w.relative_humidity_2m > 100
