-- Each database engine's current price relative to the cheapest engine for the same type, location and deployment.
WITH db_rates AS (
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
  WHERE d.offerCode = 'AmazonRDS' AND tt.key IN ('OnDemand', 'Reserved')
),
db_products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonRDS'
),
db AS (
  SELECT r.*, p.attributes['instanceType'] AS instance_type, p.attributes['location'] AS location,
         p.attributes['deploymentOption'] AS deployment_option, p.attributes['databaseEngine'] AS database_engine
  FROM db_rates r JOIN db_products p ON r.version = p.version AND r.sku = p.sku
),
e AS (
  SELECT instance_type, location, deployment_option, database_engine, min(price_per_unit) AS price
  FROM db WHERE version = (SELECT max(version) FROM db) AND term_type = 'OnDemand' AND currency = 'USD'
    AND unit = 'Hrs' AND instance_type IS NOT NULL AND price_per_unit > 0
  GROUP BY ALL
)
SELECT *, min(price) OVER (PARTITION BY instance_type, location, deployment_option) AS cheapest_engine_price,
       CAST(price AS DOUBLE) / CAST(min(price) OVER (PARTITION BY instance_type, location, deployment_option) AS DOUBLE) AS premium
FROM e
