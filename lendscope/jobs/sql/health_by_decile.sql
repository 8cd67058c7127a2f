WITH recent_emodes AS (FROM emodes WHERE file_day >= '2023-01-27')
SELECT decile, category, accounts AS hf, share AS hf_ratio
FROM (WITH emodes AS (FROM recent_emodes) FROM {{daily_health_by_decile}})
WHERE day = '2025-03-01'
