-- Current on-demand USD prices per offer and family in powers of ten.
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
products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE true
),
rp AS (
  SELECT r.*, p.product_family FROM rates r JOIN products p ON r.offer_code = p.offer_code AND r.version = p.version AND r.sku = p.sku
),
latest_offer AS (SELECT offerCode AS offer_code, max(version) AS version FROM offer_docs GROUP BY 1),
h AS (
  SELECT rp.*, CASE WHEN price_per_unit > 0 THEN CAST(floor(log10(CAST(price_per_unit AS DOUBLE))) AS INTEGER) END AS bucket
  FROM rp JOIN latest_offer l ON rp.offer_code = l.offer_code AND rp.version = l.version
  WHERE term_type = 'OnDemand' AND currency = 'USD'
)
SELECT offer_code, product_family, bucket, CAST(count(*) AS BIGINT) AS price_rows, CAST(count(DISTINCT sku) AS BIGINT) AS skus,
       min(price_per_unit) AS min_price, max(price_per_unit) AS max_price
FROM h GROUP BY ALL
