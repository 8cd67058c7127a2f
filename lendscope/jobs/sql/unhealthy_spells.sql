SELECT user_address, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS snapshots,
       min(health_factor) AS lowest_factor, max(debt_usd) AS peak_debt_usd
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY user_address ORDER BY day) AS run
      FROM health JOIN snapshot_days USING (day)
      WHERE deposit_usd > 100 AND health_factor < 1)
GROUP BY user_address, run
