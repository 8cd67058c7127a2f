SELECT object_key, file_day,
       fields[list_position(header, 'active_user_address')] AS active_user_address,
       try_cast(regexp_extract(fields[list_position(header, 'snapshot_block')], '^-?[0-9]+$')
                AS BIGINT) AS snapshot_block,
       try_cast(regexp_extract(fields[list_position(header, 'emode')], '^-?[0-9]+(\.0+)?$')
                AS INT) AS emode
FROM csv_lines
WHERE feed = 'emodes' AND file_day IS NOT NULL AND snapshot_block IS NOT NULL
  AND list_has_all(header, ['active_user_address', 'snapshot_block', 'emode'])
