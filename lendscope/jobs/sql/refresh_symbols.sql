SELECT underlying_asset, symbol, if(symbol IS NULL, NULL, filed) AS file_day
FROM (SELECT underlying_asset, symbol, NULL::DATE AS filed FROM symbols
      UNION ALL
      SELECT fields[list_position(header, 'underlyingAsset')],
             fields[list_position(header, 'symbol')], file_day
      FROM csv_lines
      WHERE feed = 'symbols' AND file_day IS NOT NULL AND list_contains(header, 'symbol'))
WHERE underlying_asset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY underlying_asset
    ORDER BY symbol IS NULL, filed DESC NULLS LAST, symbol DESC) = 1
