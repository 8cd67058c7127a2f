SELECT day, underlying_asset, sum(owed.debt_usd) AS total_debt,
       sum(if(total.debt_usd > 100 AND total.deposit_usd > 0, owed.debt_usd, 0)) AS attributed,
       sum(if(total.debt_usd > 100 AND total.deposit_usd = 0, owed.debt_usd, 0)) AS unbacked,
       sum(if(total.debt_usd <= 100, owed.debt_usd, 0)) AS below_floor,
       count(*) FILTER (total.debt_usd > 100 AND total.deposit_usd > 0) AS borrowers
FROM holdings AS owed JOIN account_totals AS total USING (day, user_address)
WHERE owed.debt_usd > 0
GROUP BY day, underlying_asset
