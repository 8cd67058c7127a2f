SELECT collateral_asset AS underlyingAssetFrom, debt_asset AS underlyingAssetTo,
       symbolFrom, symbolTo, coalesce(sum(piece_usd), 0) AS debt, day,
       debt / nullif(sum(debt) OVER (PARTITION BY day), 0) AS debt_ratio,
       symbolFrom || '=>' || symbolTo AS category
FROM asset_pairs LEFT JOIN pieces USING (day, collateral_asset, debt_asset)
WHERE day BETWEEN '2023-01-27' AND '2025-03-01'
GROUP BY day, collateral_asset, debt_asset, symbolFrom, symbolTo
