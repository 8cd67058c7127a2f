SELECT category, count(*) AS quantity, day,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY day) AS hf_ratio
FROM health
WHERE deposit_usd > 100
GROUP BY day, category
