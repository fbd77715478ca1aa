SELECT * FROM catalog_tables WHERE platform = 'hive' AND schema_name = 'dw'
UNION ALL
SELECT * FROM {{described_tables}}
