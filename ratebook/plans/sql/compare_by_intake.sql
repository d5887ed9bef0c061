-- Lowest yearly USD price per vendor for each intake (Azure, AWS) name pair, and the cheaper vendor.
WITH ec2_rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, tk.value.sku AS sku,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         tk.value.termAttributes['LeaseContractLength'] AS lease_contract_length,
         tk.value.termAttributes['OfferingClass'] AS offering_class,
         tk.value.termAttributes['PurchaseOption'] AS purchase_option,
         pd.value.description AS price_description, pd.value.unit AS unit,
         CAST(pd.value.beginRange AS DECIMAL(28,10)) AS begin_range,
         CAST(NULLIF(pd.value.endRange, 'Inf') AS DECIMAL(28,10)) AS end_range,
         CAST(pp.value AS DECIMAL(20,10)) AS price_per_unit
  FROM offer_docs d,
       unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk), unnest(map_entries(tk.value.priceDimensions)) e(pd),
       unnest(map_entries(pd.value.pricePerUnit)) f(pp)
  WHERE d.offerCode = 'AmazonEC2' AND tt.key = 'OnDemand'
),
ec2_products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonEC2' AND regexp_replace(p.value.productFamily, '\s+', '', 'g') IN ('ComputeInstance', 'ComputeInstance(baremetal)')
),
compute AS (
  SELECT r.*, p.product_family, p.attributes['location'] AS location, p.attributes['instanceType'] AS instance_type,
         p.attributes['tenancy'] AS tenancy, p.attributes['operatingSystem'] AS operating_system,
         p.attributes['vcpu'] AS vcpu_text, p.attributes['memory'] AS memory_text,
         p.attributes['preInstalledSw'] AS pre_installed_sw, p.attributes['capacitystatus'] AS capacity_status,
         CAST(r.price_per_unit * 8760 AS DECIMAL(38,10)) AS yearly_price
  FROM ec2_rates r JOIN ec2_products p ON r.version = p.version AND r.sku = p.sku
),
latest_compute AS (SELECT * FROM compute WHERE version = (SELECT max(version) FROM compute)),
meters AS (
  SELECT DISTINCT ON (c.Currency, m.MeterId)
         c.Currency AS currency, m.MeterId AS meter_id, m.MeterName AS meter_name,
         m.MeterCategory AS meter_category, m.MeterSubCategory AS meter_sub_category,
         m.MeterRegion AS meter_region, m.MeterStatus AS meter_status, m.Unit AS unit,
         CAST(CAST(m.EffectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         m.MeterRates['0'] AS price_per_unit,
         CAST(m.MeterRates['0'] * 8760 AS DECIMAL(38,10)) AS yearly_price
  FROM rate_cards c, unnest(c.Meters) u(m)
),
vm AS (SELECT * FROM meters WHERE meter_category = 'Virtual Machines'),
aws AS (SELECT instance_type, min(yearly_price) AS aws_yearly_price FROM latest_compute
         WHERE currency = 'USD' AND yearly_price > 0 GROUP BY 1),
az AS (SELECT meter_name, min(yearly_price) AS azure_yearly_price FROM vm WHERE currency = 'USD' AND yearly_price > 0 GROUP BY 1),
pairs AS (SELECT DISTINCT sku_azure, sku_aws FROM intake_sheet WHERE sku_azure IS NOT NULL AND sku_aws IS NOT NULL)
SELECT p.sku_azure, p.sku_aws, az.azure_yearly_price, aws.aws_yearly_price,
       CAST(aws.aws_yearly_price - az.azure_yearly_price AS DECIMAL(38,10)) AS difference,
       CASE WHEN aws.aws_yearly_price - az.azure_yearly_price > 0 THEN 'Azure'
            WHEN aws.aws_yearly_price - az.azure_yearly_price < 0 THEN 'AWS'
            WHEN aws.aws_yearly_price - az.azure_yearly_price = 0 THEN 'tie' END AS cheaper_vendor
FROM pairs p LEFT JOIN az ON az.meter_name = p.sku_azure LEFT JOIN aws ON aws.instance_type = p.sku_aws
