-- Cheapest location and price spread of each current Linux instance type.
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
base AS (
  SELECT * FROM latest_compute
  WHERE currency = 'USD' AND unit = 'Hrs' AND product_family = 'Compute Instance' AND operating_system = 'Linux'
    AND tenancy = 'Shared' AND price_per_unit > 0 AND instance_type IS NOT NULL AND location IS NOT NULL
    AND pre_installed_sw = 'NA' AND capacity_status = 'Used'
),
tl AS (SELECT location, instance_type, min(price_per_unit) AS price FROM base GROUP BY 1, 2)
SELECT instance_type, arg_min(location, (price_per_unit, location)) AS cheapest_location,
       min(price_per_unit) AS min_price, max(price_per_unit) AS max_price, CAST(count(DISTINCT location) AS BIGINT) AS locations
FROM base GROUP BY instance_type
