SELECT day, underlying_asset, count(*) AS accounts, sum(owed.debt_usd) AS debt_usd,
       sum((total.debt_usd - total.deposit_usd) * owed.debt_usd / total.debt_usd) AS shortfall_usd
FROM holdings AS owed JOIN account_totals AS total USING (day, user_address)
WHERE owed.debt_usd > 0 AND total.debt_usd > total.deposit_usd
GROUP BY day, underlying_asset
