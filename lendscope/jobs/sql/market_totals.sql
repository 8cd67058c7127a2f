SELECT *, avg(deposit_usd) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS deposit_mean_7d
FROM (SELECT day, count(*) AS accounts,
             count(*) FILTER (totals.deposit_usd > 100) AS depositors,
             count(*) FILTER (totals.debt_usd > 100) AS borrowers,
             count(*) FILTER (day = first_day) AS new_accounts,
             sum(deposit_usd) AS deposit_usd, sum(debt_usd) AS debt_usd
      FROM (SELECT *, min(day) OVER (PARTITION BY user_address) AS first_day
            FROM account_totals) AS totals
      GROUP BY day)
