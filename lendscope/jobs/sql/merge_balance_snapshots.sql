WITH fetched AS (
    SELECT snapshot_day, user_address, underlying_asset,
           {'decimals': decimals, 'deposit': scaled_atoken_balance,
            'debt': scaled_variable_debt} AS fresh
    FROM {{ingest_balance_responses}} JOIN balance_responses USING (response_id)
    WHERE user_address || underlying_asset || decimals
          || scaled_atoken_balance || scaled_variable_debt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, user_address, underlying_asset
        ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
),
loaded AS (
    SELECT DISTINCT snapshot_day, user_address, underlying_asset,
           {'decimals': decimals, 'deposit': scaled_atoken_balance,
            'debt': scaled_variable_debt} AS former
    FROM balances
)
SELECT snapshot_day, user_address, underlying_asset,
       coalesce(fresh, former).decimals AS decimals,
       coalesce(fresh, former).deposit AS scaled_atoken_balance,
       coalesce(fresh, former).debt AS scaled_variable_debt,
       CASE WHEN former IS NULL THEN 'inserted'
            WHEN fresh IS NOT NULL AND fresh IS DISTINCT FROM former THEN 'updated'
            ELSE 'kept' END AS outcome
FROM loaded FULL JOIN fetched USING (snapshot_day, user_address, underlying_asset)
