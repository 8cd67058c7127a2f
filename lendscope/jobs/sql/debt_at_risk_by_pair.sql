SELECT day, collateral_asset, debt_asset, sum(piece_usd) AS debt_usd,
       sum(if(health_factor < 1.25, piece_usd, 0)) AS at_risk_usd,
       count(*) FILTER (health_factor < 1.25) AS at_risk_accounts
FROM pieces JOIN health USING (day, user_address)
GROUP BY day, collateral_asset, debt_asset
