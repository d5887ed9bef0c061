-- Shards, repeated shards, products, priced SKUs and price rows per offer document.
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
base AS (
  SELECT offerCode AS offer_code, version, count(*) AS shard_rows,
         count(*) - count(DISTINCT md5(CAST(to_json(d) AS VARCHAR))) AS repeated_rows,
         max(CAST(CAST(publicationDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS publication_date
  FROM offer_docs d GROUP BY 1, 2
),
prods AS (
  SELECT d.offerCode AS offer_code, d.version, count(DISTINCT p.key) AS products
  FROM offer_docs d, unnest(map_entries(d.products)) g(p) GROUP BY 1, 2
),
skus AS (
  SELECT d.offerCode AS offer_code, d.version,
         count(DISTINCT CASE WHEN tt.key = 'OnDemand' THEN sk.key END) AS ondemand_skus,
         count(DISTINCT CASE WHEN tt.key = 'Reserved' THEN sk.key END) AS reserved_skus
  FROM offer_docs d, unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk) GROUP BY 1, 2
),
prices AS (SELECT offer_code, version, count(*) AS price_rows FROM rates GROUP BY 1, 2)
SELECT b.offer_code, b.version, CAST(b.shard_rows AS BIGINT) AS shard_rows, CAST(b.repeated_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(p.products, 0) AS BIGINT) AS products, CAST(coalesce(s.ondemand_skus, 0) AS BIGINT) AS ondemand_skus,
       CAST(coalesce(s.reserved_skus, 0) AS BIGINT) AS reserved_skus, CAST(coalesce(r.price_rows, 0) AS BIGINT) AS price_rows,
       b.publication_date
FROM base b
LEFT JOIN prods p ON p.offer_code = b.offer_code AND p.version = b.version
LEFT JOIN skus s ON s.offer_code = b.offer_code AND s.version = b.version
LEFT JOIN prices r ON r.offer_code = b.offer_code AND r.version = b.version
