-- Yearly cost of the intake sheet under each vendor's best one- and three-year reservation.
WITH reserved AS (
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
  )
  SELECT * FROM savings
),
machines AS (
  SELECT DISTINCT d.version, p.value.sku AS sku, p.value.attributes['instanceType'] AS instance_type
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonEC2'
    AND regexp_replace(p.value.productFamily, '\s+', '', 'g') IN ('ComputeInstance', 'ComputeInstance(baremetal)')
),
azure AS (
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
),
prices AS (
  SELECT 'AWS' AS vendor, lease_contract_length AS lease, instance_type AS name, effective_hourly * 8760 AS price
  FROM reserved JOIN machines USING (version, sku) WHERE offer_code = 'AmazonEC2'
  UNION ALL SELECT 'Azure', '1yr', meter_name, one_year_reservation FROM azure WHERE currency = 'USD'
  UNION ALL SELECT 'Azure', '3yr', meter_name, three_year_reservation FROM azure WHERE currency = 'USD'
),
best AS (SELECT vendor, lease, name, min(price) AS price FROM prices WHERE price > 0 GROUP BY ALL),
asked AS (
  SELECT infra_disposition, vendor, lease, CASE vendor WHEN 'AWS' THEN sku_aws ELSE sku_azure END AS name
  FROM intake_sheet, (VALUES ('AWS'), ('Azure')) v(vendor), (VALUES ('1yr'), ('3yr')) l(lease)
)
SELECT infra_disposition, vendor, lease, count(*) AS intake_rows, count(price) AS covered_rows, coalesce(sum(price), 0) AS yearly_cost
FROM asked LEFT JOIN best USING (vendor, lease, name)
GROUP BY infra_disposition, vendor, lease
