SELECT table_id, ordinal, column_name, column_type, not_null, column_default, column_comment FROM catalog_columns
