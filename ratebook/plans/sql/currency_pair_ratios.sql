-- Second-currency prices against US dollar prices per offer and version.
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
usd AS (SELECT * FROM rates WHERE currency = 'USD'),
oth AS (SELECT * FROM rates WHERE currency <> 'USD'),
pairs AS (
  SELECT o.offer_code, o.version, o.currency, count(*) AS pairs,
         min(CASE WHEN u.price_per_unit > 0 THEN CAST(o.price_per_unit AS DOUBLE) / CAST(u.price_per_unit AS DOUBLE) END) AS min_ratio,
         max(CASE WHEN u.price_per_unit > 0 THEN CAST(o.price_per_unit AS DOUBLE) / CAST(u.price_per_unit AS DOUBLE) END) AS max_ratio,
         avg(CASE WHEN u.price_per_unit > 0 THEN CAST(o.price_per_unit AS DOUBLE) / CAST(u.price_per_unit AS DOUBLE) END) AS avg_ratio
  FROM oth o JOIN usd u ON o.offer_code = u.offer_code AND o.version = u.version AND o.term_type = u.term_type
   AND o.term_key = u.term_key AND o.rate_code = u.rate_code
  GROUP BY 1, 2, 3
),
uo AS (
  SELECT u.offer_code, u.version, count(*) AS usd_only FROM usd u
  WHERE NOT EXISTS (SELECT 1 FROM oth o WHERE o.offer_code = u.offer_code AND o.version = u.version
    AND o.term_type = u.term_type AND o.term_key = u.term_key AND o.rate_code = u.rate_code)
  GROUP BY 1, 2
),
cur AS (SELECT DISTINCT offer_code, version, currency FROM oth)
SELECT c.offer_code, c.version, c.currency, CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs,
       CAST(coalesce(uo.usd_only, 0) AS BIGINT) AS usd_only, p.min_ratio, p.max_ratio, p.avg_ratio
FROM cur c LEFT JOIN pairs p ON p.offer_code = c.offer_code AND p.version = c.version AND p.currency = c.currency
LEFT JOIN uo ON uo.offer_code = c.offer_code AND uo.version = c.version
