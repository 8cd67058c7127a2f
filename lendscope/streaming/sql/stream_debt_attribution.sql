SELECT day, collateral_asset, debt_asset, sum(piece_usd) AS debt_usd, count(*) AS borrowers
FROM pieces
GROUP BY day, collateral_asset, debt_asset
