-- The intake sheet's eleven text columns, empty cells as NULL.
SELECT NULLIF(infra_disposition, '') AS infra_disposition, NULLIF(sku_azure, '') AS sku_azure, NULLIF(sku_aws, '') AS sku_aws, NULLIF(sku_gcp, '') AS sku_gcp, NULLIF(on_prem_database_name, '') AS on_prem_database_name, NULLIF(aws_database_name, '') AS aws_database_name, NULLIF(aws_database_instance, '') AS aws_database_instance, NULLIF(azure_database_name, '') AS azure_database_name, NULLIF(azure_database_instance, '') AS azure_database_instance, NULLIF(gcp_database_name, '') AS gcp_database_name, NULLIF(gcp_database_instance, '') AS gcp_database_instance FROM intake_sheet
