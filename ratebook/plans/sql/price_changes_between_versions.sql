-- Prices that differ from the same rate key's price in the offer's previous version.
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
versions AS (
  SELECT offer_code, version,
         lag(version) OVER (PARTITION BY offer_code ORDER BY version) AS previous_version,
         lead(version) OVER (PARTITION BY offer_code ORDER BY version) AS next_version,
         row_number() OVER (PARTITION BY offer_code ORDER BY version) AS ord,
         max(version) OVER (PARTITION BY offer_code) AS latest_version,
         min(version) OVER (PARTITION BY offer_code) AS first_version
  FROM (SELECT DISTINCT offerCode AS offer_code, version FROM offer_docs)
),
changes AS (
  SELECT n.offer_code, n.term_type, n.term_key, n.rate_code, n.currency, n.version,
         v.previous_version, o.price_per_unit AS old_price, n.price_per_unit AS new_price,
         CASE WHEN o.price_per_unit = 0 THEN NULL
              ELSE CAST(n.price_per_unit AS DOUBLE) / CAST(o.price_per_unit AS DOUBLE) END AS change_ratio
  FROM rates n JOIN versions v ON n.offer_code = v.offer_code AND n.version = v.version
  JOIN rates o ON o.offer_code = n.offer_code AND o.version = v.previous_version
   AND o.term_type = n.term_type AND o.term_key = n.term_key AND o.rate_code = n.rate_code
   AND o.currency = n.currency
  WHERE o.price_per_unit <> n.price_per_unit
)
SELECT * FROM changes
