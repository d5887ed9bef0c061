-- Every pricing unit per offer and family, with a spelling-insensitive key and variant count.
WITH rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, sk.key AS sku_key, tk.value.sku AS sku,
         tk.value.offerTermCode AS offer_term_code,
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
),
products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
),
rp AS (
  SELECT r.offer_code, r.version, r.term_type, r.term_key, r.rate_code, r.currency, r.sku, r.unit,
         r.price_per_unit, r.begin_range, r.end_range, p.product_family,
         p.attributes['location'] AS location, p.attributes['instanceType'] AS instance_type
  FROM rates r JOIN products p ON r.offer_code = p.offer_code AND r.version = p.version AND r.sku = p.sku
),
u AS (
  SELECT offer_code, product_family, unit,
         regexp_replace(regexp_replace(lower(unit), '[-/\s]', '', 'g'), 'nth$', '') AS unit_key,
         count(DISTINCT (version, term_type, term_key, rate_code, currency)) AS price_rows,
         count(DISTINCT sku) AS skus
  FROM rp GROUP BY offer_code, product_family, unit
)
SELECT offer_code, product_family, unit, unit_key, CAST(price_rows AS BIGINT) AS price_rows, CAST(skus AS BIGINT) AS skus,
       CAST(count(*) OVER (PARTITION BY offer_code, product_family, unit_key) AS BIGINT) AS variants
FROM u
