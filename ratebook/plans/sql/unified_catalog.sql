-- All six catalogs in one schema of vendor, service, SKU, location, unit, currency, price and date.
SELECT 'AWS' AS vendor, 'compute' AS service, sku AS sku, location AS location, unit, currency, price_per_unit, effective_date
FROM (
WITH rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, tk.value.sku AS sku,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         tk.value.termAttributes['LeaseContractLength'] AS lease_contract_length,
         tk.value.termAttributes['OfferingClass'] AS offering_class,
         tk.value.termAttributes['PurchaseOption'] AS purchase_option,
         pd.value.description AS price_description, pd.value.unit AS unit,
         CAST(pp.value AS DECIMAL(20,10)) AS price_per_unit
  FROM offer_docs d,
       unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk), unnest(map_entries(tk.value.priceDimensions)) e(pd),
       unnest(map_entries(pd.value.pricePerUnit)) f(pp)
  WHERE d.offerCode = 'AmazonEC2' AND tt.key = 'OnDemand'
),
products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.value.sku AS sku,
         p.value.productFamily AS product_family,
         p.value.attributes['marketoption'] AS market_option,
         p.value.attributes['servicecode'] AS service_code,
         p.value.attributes['location'] AS location,
         p.value.attributes['instanceType'] AS instance_type,
         p.value.attributes['tenancy'] AS tenancy,
         p.value.attributes['operatingSystem'] AS operating_system
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonEC2'
    AND regexp_replace(p.value.productFamily, '\s+', '', 'g') IN ('ComputeInstance', 'ComputeInstance(baremetal)')
)
SELECT CAST(row_number() OVER (ORDER BY r.sku, r.version, r.term_key, r.rate_code, r.currency) AS BIGINT) AS price_id,
       r.offer_code, r.version, r.sku, r.term_type, r.term_key, r.rate_code, r.currency, r.effective_date,
       r.lease_contract_length, r.offering_class, r.purchase_option, r.price_description, r.unit,
       r.price_per_unit, p.product_family, p.market_option, p.service_code, p.location,
       p.instance_type, p.tenancy, p.operating_system,
       CAST(r.price_per_unit * 8760 AS DECIMAL(38,10)) AS yearly_price
FROM rates r JOIN products p ON r.offer_code = p.offer_code AND r.version = p.version AND r.sku = p.sku
) c
UNION ALL
SELECT 'AWS' AS vendor, 'block_storage' AS service, sku AS sku, location AS location, unit, currency, price_per_unit, effective_date
FROM (
WITH rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, tk.value.sku AS sku,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         pd.value.description AS price_description, pd.value.unit AS unit,
         CAST(pp.value AS DECIMAL(20,10)) AS price_per_unit
  FROM offer_docs d,
       unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk), unnest(map_entries(tk.value.priceDimensions)) e(pd),
       unnest(map_entries(pd.value.pricePerUnit)) f(pp)
  WHERE d.offerCode = 'AmazonEC2' AND tt.key = 'OnDemand'
),
products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.value.sku AS sku,
         p.value.attributes['location'] AS location,
         p.value.attributes['storageMedia'] AS storage_media,
         p.value.attributes['volumeType'] AS volume_type,
         p.value.attributes['maxVolumeSize'] AS max_volume_size,
         p.value.attributes['maxIopsvolume'] AS max_iops_volume,
         p.value.attributes['maxThroughputvolume'] AS max_throughput_volume,
         p.value.attributes['maxIopsBurstPerformance'] AS max_iops_burst_performance,
         p.value.attributes['volumeApiName'] AS volume_api_name,
         p.value.attributes['marketoption'] AS market_option
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonEC2' AND p.value.productFamily = 'Storage'
)
SELECT CAST(row_number() OVER (ORDER BY r.sku, r.version, r.term_key, r.rate_code, r.currency) AS BIGINT) AS price_id,
       r.offer_code, r.version, r.sku, r.term_type, r.term_key, r.rate_code, r.currency, r.effective_date,
       r.price_description, r.unit, r.price_per_unit, p.location, p.storage_media, p.volume_type,
       p.max_volume_size, p.max_iops_volume, p.max_throughput_volume, p.max_iops_burst_performance,
       p.volume_api_name, p.market_option
FROM rates r JOIN products p ON r.offer_code = p.offer_code AND r.version = p.version AND r.sku = p.sku
) c
UNION ALL
SELECT 'AWS' AS vendor, 'database' AS service, sku AS sku, location AS location, unit, currency, price_per_unit, effective_date
FROM (
WITH rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, tk.value.sku AS sku,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         tk.value.termAttributes['LeaseContractLength'] AS lease_contract_length,
         tk.value.termAttributes['OfferingClass'] AS offering_class,
         tk.value.termAttributes['PurchaseOption'] AS purchase_option,
         pd.value.description AS price_description, pd.value.unit AS unit,
         CAST(pp.value AS DECIMAL(20,10)) AS price_per_unit
  FROM offer_docs d,
       unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk), unnest(map_entries(tk.value.priceDimensions)) e(pd),
       unnest(map_entries(pd.value.pricePerUnit)) f(pp)
  WHERE d.offerCode = 'AmazonRDS' AND tt.key IN ('OnDemand', 'Reserved')
),
products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.value.sku AS sku,
         p.value.attributes['location'] AS location,
         p.value.attributes['instanceType'] AS instance_type,
         p.value.attributes['currentGeneration'] AS current_generation,
         p.value.attributes['instanceFamily'] AS instance_family,
         p.value.attributes['vcpu'] AS vcpu,
         p.value.attributes['memory'] AS memory,
         p.value.attributes['databaseEngine'] AS database_engine,
         p.value.attributes['databaseEdition'] AS database_edition,
         p.value.attributes['licenseModel'] AS license_model,
         p.value.attributes['deploymentOption'] AS deployment_option
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonRDS'
)
SELECT CAST(row_number() OVER (ORDER BY r.sku, r.version, r.term_type, r.term_key, r.rate_code, r.currency) AS BIGINT) AS price_id,
       r.offer_code, r.version, r.sku, r.term_type, r.term_key, r.rate_code, r.currency, r.effective_date,
       r.price_description, r.unit, r.price_per_unit, r.lease_contract_length, r.offering_class,
       r.purchase_option, p.location, p.instance_type, p.current_generation, p.instance_family,
       p.vcpu, p.memory, p.database_engine, p.database_edition, p.license_model, p.deployment_option
FROM rates r JOIN products p ON r.offer_code = p.offer_code AND r.version = p.version AND r.sku = p.sku
) c
UNION ALL
SELECT 'AWS' AS vendor, 'object_storage' AS service, sku AS sku, location AS location, unit, currency, price_per_unit, effective_date
FROM (
WITH rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, tk.value.sku AS sku,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         pd.value.description AS price_description, pd.value.unit AS unit,
         CAST(pd.value.beginRange AS DECIMAL(28,10)) AS begin_range,
         CAST(NULLIF(pd.value.endRange, 'Inf') AS DECIMAL(28,10)) AS end_range,
         CAST(pp.value AS DECIMAL(20,10)) AS price_per_unit
  FROM offer_docs d,
       unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk), unnest(map_entries(tk.value.priceDimensions)) e(pd),
       unnest(map_entries(pd.value.pricePerUnit)) f(pp)
  WHERE d.offerCode = 'AmazonS3' AND tt.key = 'OnDemand'
),
products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.value.sku AS sku,
         p.value.productFamily AS product_family,
         p.value.attributes['storageClass'] AS storage_class,
         p.value.attributes['volumeType'] AS volume_type,
         p.value.attributes['location'] AS location,
         p.value.attributes['groupDescription'] AS group_description,
         p.value.attributes['feeDescription'] AS fee_description
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonS3'
)
SELECT CAST(row_number() OVER (ORDER BY r.sku, r.version, r.term_key, r.rate_code, r.currency) AS BIGINT) AS price_id,
       r.offer_code, r.version, r.sku, r.term_type, r.term_key, r.rate_code, r.currency,
       p.product_family, r.price_description, p.group_description, p.fee_description,
       r.effective_date, r.begin_range, r.end_range, r.unit, r.price_per_unit, p.location,
       p.storage_class, p.volume_type
FROM rates r JOIN products p ON r.offer_code = p.offer_code AND r.version = p.version AND r.sku = p.sku
) c
UNION ALL
SELECT 'Azure' AS vendor, 'compute' AS service, meter_id AS sku, meter_region AS location, unit, currency, price_per_unit, effective_date
FROM (
WITH meters AS (
  SELECT DISTINCT ON (c.Currency, m.MeterId)
         c.Currency AS currency, m.MeterId AS meter_id, m.MeterName AS meter_name,
         m.MeterCategory AS meter_category, m.MeterSubCategory AS meter_sub_category,
         m.MeterRegion AS meter_region, m.MeterStatus AS meter_status, m.Unit AS unit,
         CAST(CAST(m.EffectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         m.MeterRates['0'] AS price_per_unit
  FROM rate_cards c, unnest(c.Meters) u(m)
  WHERE m.MeterCategory = 'Virtual Machines'
),
priced AS (
  SELECT *, CAST(price_per_unit * 8760 AS DECIMAL(38,10)) AS yearly_price FROM meters
)
SELECT CAST(row_number() OVER (ORDER BY meter_id NULLS FIRST, currency NULLS FIRST) AS BIGINT) AS price_id,
       currency, meter_id, meter_name, meter_category, meter_sub_category, meter_region,
       meter_status, unit, effective_date, price_per_unit, yearly_price,
       CAST(yearly_price AS DOUBLE) * (1.0 / 1.666667) AS one_year_reservation,
       CAST(yearly_price AS DOUBLE) * (1.0 / 1.666667) * (1.0 / 1.5) AS three_year_reservation
FROM priced
) c
UNION ALL
SELECT 'Azure' AS vendor, 'storage' AS service, meter_id AS sku, meter_region AS location, unit, currency, price_per_unit, effective_date
FROM (
WITH meters AS (
  SELECT DISTINCT ON (c.Currency, m.MeterId)
         c.Currency AS currency, m.MeterId AS meter_id, m.MeterName AS meter_name,
         m.MeterCategory AS meter_category, m.MeterSubCategory AS meter_sub_category,
         m.MeterRegion AS meter_region, m.MeterStatus AS meter_status, m.Unit AS unit,
         CAST(CAST(m.EffectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         m.MeterRates['0'] AS price_per_unit
  FROM rate_cards c, unnest(c.Meters) u(m)
)
SELECT CAST(row_number() OVER (ORDER BY meter_id NULLS FIRST, currency NULLS FIRST) AS BIGINT) AS price_id,
       currency, meter_id, meter_name, meter_category, meter_sub_category, meter_region,
       meter_status, unit, effective_date, price_per_unit
FROM meters
) c
