-- On-demand price movement per family between each offer's first and latest versions.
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
versions AS (
  SELECT offer_code, version,
         lag(version) OVER (PARTITION BY offer_code ORDER BY version) AS previous_version,
         lead(version) OVER (PARTITION BY offer_code ORDER BY version) AS next_version,
         row_number() OVER (PARTITION BY offer_code ORDER BY version) AS ord,
         max(version) OVER (PARTITION BY offer_code) AS latest_version,
         min(version) OVER (PARTITION BY offer_code) AS first_version
  FROM (SELECT DISTINCT offerCode AS offer_code, version FROM offer_docs)
),
bounds AS (SELECT DISTINCT offer_code, first_version, latest_version FROM versions),
pairs AS (
  SELECT l.offer_code, l.product_family, l.currency, b.first_version, b.latest_version,
         f.price_per_unit AS first_price, l.price_per_unit AS latest_price
  FROM rp l JOIN bounds b ON l.offer_code = b.offer_code AND l.version = b.latest_version
  JOIN rp f ON f.offer_code = l.offer_code AND f.version = b.first_version AND f.term_key = l.term_key
   AND f.rate_code = l.rate_code AND f.currency = l.currency
  WHERE l.term_type = 'OnDemand' AND f.term_type = 'OnDemand'
)
SELECT offer_code, product_family, currency, any_value(first_version) AS first_version,
       any_value(latest_version) AS latest_version, CAST(count(*) AS BIGINT) AS rate_keys,
       CAST(sum(CASE WHEN latest_price <> first_price THEN 1 ELSE 0 END) AS BIGINT) AS changed,
       avg(CASE WHEN first_price > 0 THEN CAST(latest_price AS DOUBLE) / CAST(first_price AS DOUBLE) END) AS avg_ratio
FROM pairs GROUP BY offer_code, product_family, currency
