SELECT step, target_table,
       (SELECT count(*) FROM ${loaded_keys} k WHERE k.target_table = s.target_table)
           AS rows_inserted,
       (SELECT count(*) FROM ${rejected_rows} r WHERE r.target_table = s.target_table)
           AS errors_logged
FROM ${build_steps} s
