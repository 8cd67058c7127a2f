WITH states AS (
    SELECT DISTINCT day, next_day, user_address, underlying_asset,
           [scaled_atoken_balance, scaled_variable_debt] AS amounts
    FROM balances JOIN snapshot_days ON day = snapshot_day
)
SELECT day, user_address, underlying_asset,
       CASE WHEN earlier.amounts IS NULL THEN 'insert'
            WHEN later.amounts IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       earlier.amounts[1] AS old_deposit, later.amounts[1] AS new_deposit,
       earlier.amounts[2] AS old_debt, later.amounts[2] AS new_debt
FROM states AS later
FULL JOIN (SELECT * REPLACE (next_day AS day) FROM states) AS earlier
    USING (day, user_address, underlying_asset)
WHERE earlier.amounts IS DISTINCT FROM later.amounts
  AND day > (SELECT min(snapshot_day) FROM balances)
