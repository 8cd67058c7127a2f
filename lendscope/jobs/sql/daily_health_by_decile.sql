SELECT day, decile, category, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY day, decile) AS share
FROM ranked JOIN health USING (day, user_address)
GROUP BY day, decile, category
