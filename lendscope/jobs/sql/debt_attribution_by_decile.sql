SELECT collateral_asset AS underlyingAssetFrom, debt_asset AS underlyingAssetTo,
       symbolFrom, symbolTo, coalesce(sum(piece_usd), 0) AS debt, row_decile::INT AS decile,
       debt / nullif(sum(debt) OVER (PARTITION BY row_decile), 0) AS debt_ratio,
       symbolFrom || '=>' || symbolTo AS category
FROM (SELECT *, unnest(range(1, 11)) AS row_decile FROM asset_pairs WHERE day = '2025-03-01')
LEFT JOIN (SELECT pieces.*, row_decile FROM pieces JOIN ranked USING (day, user_address))
    USING (day, row_decile, collateral_asset, debt_asset)
GROUP BY row_decile, collateral_asset, debt_asset, symbolFrom, symbolTo
