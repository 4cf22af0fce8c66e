SELECT 1 AS load_no, 'source_rows' AS view_name, 'records' AS index_name, 'overwrite' AS save_mode,
       'append' AS output_mode, '' AS partition_by, 4 AS num_partitions, '_index' AS dropped,
       (SELECT count(*) FROM source_rows) AS records
UNION ALL
SELECT unnest([2, 3]), 'breeds', 'sheets', 'append', 'append', 'breed,height_low_inches', 2, '',
       (SELECT count(*) FROM breeds)
