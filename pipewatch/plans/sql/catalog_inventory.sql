SELECT DISTINCT database_name, table_name
FROM catalog_tables JOIN monitored_databases USING (database_name)
