SELECT decile, category, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY decile) AS count_ratio
FROM ranked
LEFT JOIN {{interaction_counts}} AS counted USING (user_address)
JOIN activity_bands ON coalesce(counted.count, 0) >= low AND coalesce(counted.count, 0) < high
WHERE day = '2025-03-01'
GROUP BY decile, category
