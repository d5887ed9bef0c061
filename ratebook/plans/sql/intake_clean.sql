-- Normalised intake name pairs with how many raw rows share each.
WITH clean AS (
  SELECT NULLIF(regexp_replace(regexp_replace(regexp_replace(sku_azure, '^\s+|\s+$', '', 'g'), ' - Expired$', ''), '^\s+|\s+$', '', 'g'), '') AS sku_azure,
         NULLIF(lower(regexp_replace(sku_aws, '^\s+|\s+$', '', 'g')), '') AS sku_aws,
         CASE WHEN sku_azure IS NOT NULL THEN regexp_replace(sku_azure, '^\s+|\s+$', '', 'g') LIKE '% - Expired' END AS azure_expired
  FROM intake_sheet
)
SELECT sku_azure, sku_aws, azure_expired, CAST(count(*) AS BIGINT) AS raw_rows FROM clean GROUP BY sku_azure, sku_aws, azure_expired
