SELECT 'deposits_repartition_over_time' AS report, day::VARCHAR AS slice, deposit_category AS item,
       NULL::VARCHAR AS pair_label, count::DOUBLE AS measure, NULL::DOUBLE AS ratio
FROM {{deposit_distribution}}
UNION ALL
SELECT 'debt_repartition_over_time', day::VARCHAR, debt_category, NULL, count, NULL
FROM {{debt_distribution}}
UNION ALL
SELECT 'hf_over_time', day::VARCHAR, category, NULL, quantity, hf_ratio
FROM {{health_distribution}}
UNION ALL
SELECT 'ata_rep_over_time', day::VARCHAR, underlyingAssetFrom || '>' || underlyingAssetTo,
       category, debt, debt_ratio
FROM {{debt_attribution}}
UNION ALL
SELECT 'hf_per_decile', decile::VARCHAR, category, NULL, hf, hf_ratio
FROM {{health_by_decile}}
UNION ALL
SELECT 'ata_rep_per_decile', decile::VARCHAR, underlyingAssetFrom || '>' || underlyingAssetTo,
       category, debt, debt_ratio
FROM {{debt_attribution_by_decile}}
UNION ALL
SELECT 'inter_per_decile', decile::VARCHAR, category, NULL, count, count_ratio
FROM {{activity_by_decile}}
