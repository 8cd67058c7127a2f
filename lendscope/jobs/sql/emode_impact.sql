SELECT day,
       CASE WHEN emode IS NULL THEN 'unknown' WHEN emode = 0 THEN 'off' ELSE 'on' END AS status,
       count(*) AS accounts, sum(debt_usd) AS debt_usd,
       count(*) FILTER (health_factor < 1) AS unhealthy,
       count(*) FILTER (weighted_if_off / nullif(health.debt_usd, 0) < 1) AS unhealthy_if_off
FROM health
JOIN (SELECT day, user_address, sum(threshold * deposit_usd) AS weighted_if_off
      FROM holdings GROUP BY ALL) USING (day, user_address)
WHERE deposit_usd > 100
GROUP BY day, status
