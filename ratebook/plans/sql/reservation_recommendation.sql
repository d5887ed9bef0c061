-- Cheapest reserved option per location for each instance type the intake sheet asks for.
WITH rates AS (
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
  WHERE true
),
latest_offer AS (SELECT offerCode AS offer_code, max(version) AS version FROM offer_docs GROUP BY 1),
cur AS (SELECT r.* FROM rates r JOIN latest_offer l ON r.offer_code = l.offer_code AND r.version = l.version WHERE r.currency = 'USD'),
terms AS (
  SELECT offer_code, version, term_key, any_value(sku) AS sku, any_value(lease_contract_length) AS lease_contract_length,
         any_value(offering_class) AS offering_class, any_value(purchase_option) AS purchase_option,
         coalesce(sum(CASE WHEN unit = 'Quantity' THEN CAST(price_per_unit AS DOUBLE) END), 0.0) AS upfront_fee,
         sum(CASE WHEN unit = 'Hrs' THEN CAST(price_per_unit AS DOUBLE) END) AS reserved_hourly
  FROM cur WHERE term_type = 'Reserved' AND lease_contract_length IN ('1yr', '3yr')
  GROUP BY offer_code, version, term_key
),
od AS (
  SELECT offer_code, version, sku, min(CAST(price_per_unit AS DOUBLE)) AS od_hourly
  FROM cur WHERE term_type = 'OnDemand' AND unit = 'Hrs' GROUP BY 1, 2, 3
),
rs AS (
  SELECT t.*, od.od_hourly,
         t.reserved_hourly + t.upfront_fee / (8760.0 * CASE WHEN t.lease_contract_length = '1yr' THEN 1 ELSE 3 END) AS effective_hourly
  FROM terms t JOIN od ON t.offer_code = od.offer_code AND t.version = od.version AND t.sku = od.sku
),
savings AS (
  SELECT offer_code, version, sku, term_key, lease_contract_length, offering_class, purchase_option, od_hourly,
         upfront_fee, reserved_hourly, effective_hourly,
         CASE WHEN od_hourly <> 0 THEN 1.0 - effective_hourly / od_hourly END AS savings_fraction,
         CASE WHEN upfront_fee > 0 AND od_hourly > reserved_hourly THEN upfront_fee / (od_hourly - reserved_hourly) END AS breakeven_hours
  FROM rs
),
ec2_rates AS (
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
tl AS (SELECT location, instance_type, min(price_per_unit) AS price FROM base GROUP BY 1, 2),
bs AS (SELECT DISTINCT version, sku, instance_type, location FROM base),
demand AS (SELECT sku_aws, count(*) AS intake_rows FROM intake_sheet WHERE sku_aws IS NOT NULL GROUP BY 1),
cand AS (
  SELECT d.sku_aws, b.location, d.intake_rows, s.term_key, s.lease_contract_length, s.offering_class, s.purchase_option,
         s.od_hourly, s.effective_hourly, s.savings_fraction,
         row_number() OVER (PARTITION BY d.sku_aws, b.location ORDER BY s.effective_hourly NULLS LAST,
           s.lease_contract_length NULLS LAST, s.offering_class NULLS LAST, s.purchase_option NULLS LAST, s.term_key) AS pick
  FROM savings s JOIN bs b ON s.version = b.version AND s.sku = b.sku
  JOIN demand d ON d.sku_aws = b.instance_type
  WHERE s.offer_code = 'AmazonEC2'
)
SELECT sku_aws, location, CAST(intake_rows AS BIGINT) AS intake_rows, term_key, lease_contract_length, offering_class,
       purchase_option, od_hourly, effective_hourly, savings_fraction FROM cand WHERE pick = 1
