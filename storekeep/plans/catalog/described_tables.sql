SELECT * FROM catalog_tables
WHERE platform = 'gp' AND schema_name = 'public'
  AND table_id IN (SELECT table_id FROM catalog_columns WHERE ordinal > 0 AND column_comment IS NOT NULL)
