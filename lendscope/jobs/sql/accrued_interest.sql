SELECT user_address, month_start, sum(earned) AS earned_usd, sum(owed) AS owed_usd,
       count(DISTINCT day)::INT AS snapshots
FROM nightly_interest
GROUP BY user_address, month_start
