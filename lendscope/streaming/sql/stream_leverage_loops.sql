SELECT supply.block_number, supply.log_index, user_address,
       supply.underlying_asset AS supply_asset, borrow.underlying_asset AS borrow_asset,
       (epoch_us(supply.block_time) - epoch_us(borrow.block_time)) // 1000000 AS gap_seconds
FROM credited AS supply JOIN credited AS borrow USING (user_address)
WHERE supply.event_type = 'supply' AND borrow.event_type = 'borrow'
  AND (borrow.block_number, borrow.log_index) < (supply.block_number, supply.log_index)
  AND epoch_us(supply.block_time) - epoch_us(borrow.block_time) BETWEEN 0 AND 600000000
QUALIFY row_number() OVER (PARTITION BY supply.block_number, supply.log_index
    ORDER BY borrow.block_number DESC, borrow.log_index DESC) = 1
