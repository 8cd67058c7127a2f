SELECT active_user_address, snapshot_block, file_day, emode
FROM emodes
WHERE active_user_address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY active_user_address
    ORDER BY snapshot_block DESC, file_day DESC, emode DESC NULLS LAST) = 1
