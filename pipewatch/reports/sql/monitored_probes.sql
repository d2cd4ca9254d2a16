-- The distinct probes of the monitored databases. One that never answered has failed.
SELECT DISTINCT database_name, table_name, probed_at, ok IS TRUE AS ok
FROM catalog_probes JOIN monitored_databases USING (database_name)
