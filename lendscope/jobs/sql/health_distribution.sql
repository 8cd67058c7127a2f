WITH recent_emodes AS (FROM emodes WHERE file_day >= '2023-01-27')
SELECT * FROM (WITH emodes AS (FROM recent_emodes) FROM {{refresh_daily_health_report}})
WHERE day BETWEEN '2023-01-27' AND '2025-03-01'
