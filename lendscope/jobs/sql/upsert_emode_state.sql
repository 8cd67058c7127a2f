SELECT active_user_address, snapshot_block, file_day, emode
FROM (FROM emodes UNION ALL BY NAME FROM {{ingest_emode_files}})
WHERE active_user_address <> ''
QUALIFY row_number() OVER (PARTITION BY active_user_address
    ORDER BY snapshot_block DESC, file_day DESC, emode DESC NULLS LAST) = 1
