SELECT response_id, record_no, day AS snapshot_day,
       record ->> 'user_address' AS user_address,
       record ->> 'underlyingAsset' AS underlying_asset,
       try_cast(regexp_extract(record ->> 'decimals', '^-?[0-9]+$') AS INT) AS decimals,
       record ->> 'scaledATokenBalance' AS scaled_atoken_balance,
       record ->> 'scaledVariableDebt' AS scaled_variable_debt
FROM page_records
WHERE feed = 'balances'
