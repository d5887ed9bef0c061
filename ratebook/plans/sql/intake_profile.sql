-- Column-by-column checks of the intake sheet.
WITH cells AS (
SELECT 'infra_disposition' AS column_name, infra_disposition AS value FROM intake_sheet
  UNION ALL SELECT 'sku_azure' AS column_name, sku_azure AS value FROM intake_sheet
  UNION ALL SELECT 'sku_aws' AS column_name, sku_aws AS value FROM intake_sheet
  UNION ALL SELECT 'sku_gcp' AS column_name, sku_gcp AS value FROM intake_sheet
  UNION ALL SELECT 'on_prem_database_name' AS column_name, on_prem_database_name AS value FROM intake_sheet
  UNION ALL SELECT 'aws_database_name' AS column_name, aws_database_name AS value FROM intake_sheet
  UNION ALL SELECT 'aws_database_instance' AS column_name, aws_database_instance AS value FROM intake_sheet
  UNION ALL SELECT 'azure_database_name' AS column_name, azure_database_name AS value FROM intake_sheet
  UNION ALL SELECT 'azure_database_instance' AS column_name, azure_database_instance AS value FROM intake_sheet
  UNION ALL SELECT 'gcp_database_name' AS column_name, gcp_database_name AS value FROM intake_sheet
  UNION ALL SELECT 'gcp_database_instance' AS column_name, gcp_database_instance AS value FROM intake_sheet
)
SELECT column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value <> '') AS BIGINT) AS filled,
       CAST(count(DISTINCT NULLIF(value, '')) AS BIGINT) AS distinct_values,
       CAST(count(*) FILTER (WHERE value <> '' AND regexp_matches(value, '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE value <> '' AND regexp_replace(value, '\s+$', '') LIKE '%- Expired') AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE value <> '' AND regexp_matches(value, '[A-Z]') AND NOT regexp_matches(value, '[a-z]')) AS BIGINT) AS upper_case
FROM cells GROUP BY column_name
