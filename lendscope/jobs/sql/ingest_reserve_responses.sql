SELECT day AS snapshot_day,
       record ->> 'underlyingAsset' AS underlying_asset,
       record ->> 'liquidityIndex' AS liquidity_index,
       record ->> 'variableBorrowIndex' AS variable_borrow_index,
       try_cast(regexp_extract(record ->> 'underlyingTokenPriceUSD', '^[-+.0-9eE]+$')
                AS DOUBLE) AS price_usd,
       try_cast(record ->> 'reserveLiquidationThreshold' AS INT) AS liquidation_threshold,
       try_cast(record ->> '$.config.frozen' AS BOOLEAN) AS config_frozen
FROM page_records
WHERE feed = 'reserves' AND underlying_asset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, underlying_asset
    ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
