SELECT day, user_address, deposit_usd, position_rows, decile, row_decile
FROM ranked
