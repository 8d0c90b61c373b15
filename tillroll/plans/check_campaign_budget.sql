-- Campaigns that spent more than their budget.
WITH dated AS (
    SELECT file_key, line_no, line FROM campaign_lines
    WHERE regexp_matches(file_key, '(^|/)[^/]*_([0-9]{8})\.csv$')
      AND regexp_extract(file_key, '(^|/)[^/]*_([0-9]{8})\.csv$', 2)
          >= coalesce((SELECT watermark_value FROM load_cursors WHERE table_name = 'raw.marketing_campaigns'), '')
),
split AS (
    SELECT file_key, line_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN x = '' THEN NULL
                         WHEN regexp_matches(x, '^".*"$') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                         ELSE x END
           ) AS f
    FROM dated
    WHERE line_no = 1 OR NOT regexp_matches(line, '^\s*$')
),
headers AS (SELECT file_key, f AS h FROM split WHERE line_no = 1),
text_rows AS (
    SELECT s.file_key, s.line_no,
           CASE WHEN coalesce(list_position(h.h, 'campaign_id'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'campaign_id'), 0)] END AS campaign_id,
           CASE WHEN coalesce(list_position(h.h, 'campaign_name'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'campaign_name'), 0)] END AS campaign_name,
           CASE WHEN coalesce(list_position(h.h, 'channel'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'channel'), 0)] END AS channel,
           CASE WHEN coalesce(list_position(h.h, 'city'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'city'), 0)] END AS city,
           CASE WHEN coalesce(list_position(h.h, 'start_date'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'start_date'), 0)] END AS start_date,
           CASE WHEN coalesce(list_position(h.h, 'end_date'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'end_date'), 0)] END AS end_date,
           CASE WHEN coalesce(list_position(h.h, 'budget'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'budget'), 0)] END AS budget,
           CASE WHEN coalesce(list_position(h.h, 'spend'), 0) > 0 THEN s.f[coalesce(list_position(h.h, 'spend'), 0)] END AS spend
    FROM split s JOIN headers h ON s.file_key = h.file_key
    WHERE s.line_no > 1
),
typed AS (
    SELECT file_key, line_no,
           CASE WHEN regexp_matches(campaign_id, '^[+-]?[0-9]+(\.0*)?$')
                THEN TRY_CAST(regexp_extract(campaign_id, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS campaign_id,
           campaign_name, channel, city,
           CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(start_date AS DATE) END AS start_date,
           CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(end_date AS DATE) END AS end_date,
           CASE WHEN regexp_matches(budget, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(budget AS DECIMAL(18, 2)) END AS budget,
           CASE WHEN regexp_matches(spend, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(spend AS DECIMAL(18, 2)) END AS spend
    FROM text_rows
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY file_key, line_no) AS rn
        FROM typed WHERE campaign_id IS NOT NULL
    ) WHERE rn = 1
),
cleaned AS (
    SELECT campaign_id, campaign_name, channel,
           CASE WHEN city = 'Stavgrad' THEN 'Stavograd' ELSE city END AS city,
           start_date, end_date, budget, spend
    FROM firsts
    WHERE spend IS NOT NULL AND spend >= 0 AND end_date >= start_date
),
raw_campaigns AS (SELECT * FROM cleaned WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND channel IS NOT NULL AND city IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND budget IS NOT NULL AND spend IS NOT NULL),
dim_location AS (
    SELECT CAST(('0x' || substr(md5(CAST(city AS VARCHAR)), 1, 15)) AS BIGINT) AS location_key, city FROM locations
),
dim_campaigns AS (
    SELECT CAST(('0x' || substr(md5(CAST(c.campaign_id AS VARCHAR)), 1, 15)) AS BIGINT) AS campaign_key,
           c.campaign_id, c.campaign_name, c.channel, l.location_key, c.start_date, c.end_date, c.budget, c.spend
    FROM raw_campaigns c JOIN dim_location l ON c.city = l.city
)
SELECT * FROM dim_campaigns WHERE spend > budget
