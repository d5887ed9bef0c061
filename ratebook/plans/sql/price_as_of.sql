-- Every rate as it stood at 2026-07-01 00:00 UTC, from each offer's latest version published by then.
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
pubs AS (
  SELECT offerCode AS offer_code, version, max(CAST(CAST(publicationDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS publication_date
  FROM offer_docs GROUP BY 1, 2
),
in_force AS (
  SELECT offer_code, arg_max(version, (publication_date, version)) AS version
  FROM pubs WHERE publication_date <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY offer_code
)
SELECT r.offer_code, r.term_type, r.term_key, r.rate_code, r.currency, r.version, r.price_per_unit,
       r.unit, r.effective_date
FROM rates r JOIN in_force i ON r.offer_code = i.offer_code AND r.version = i.version
