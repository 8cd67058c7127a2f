SELECT day, user_address, underlying_asset, symbol, deposit_usd, debt_usd
FROM valued LEFT JOIN symbols USING (underlying_asset)
