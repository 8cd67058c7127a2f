SELECT day, user_address, collateral_asset, debt_asset, collateral_share, piece_usd AS debt_usd
FROM pieces
