WITH balances AS (
    FROM {{ingest_balance_responses}} JOIN balance_responses USING (response_id)
    WHERE user_address IS NOT NULL AND underlying_asset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, user_address, underlying_asset
        ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
),
reserves AS (FROM {{ingest_reserve_responses}})
FROM {{stream_size_distributions}}
