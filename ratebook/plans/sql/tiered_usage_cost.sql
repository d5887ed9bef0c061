-- Cost of 100,000 GB under each current graduated on-demand storage or transfer term.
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
cur AS (SELECT r.* FROM rates r JOIN latest_offer l ON r.offer_code = l.offer_code AND r.version = l.version
             WHERE r.currency = 'USD' AND r.term_type = 'OnDemand')
SELECT offer_code, version, term_key, any_value(sku) AS sku, min(unit) AS unit, CAST(count(*) AS BIGINT) AS tiers,
       CAST(100000 AS DECIMAL(28,10)) AS usage,
       CAST(sum(price_per_unit * greatest(least(CAST(100000 AS DECIMAL(28,10)), coalesce(end_range, CAST(100000 AS DECIMAL(28,10)))) - begin_range, 0)) AS DECIMAL(38,10)) AS cost
FROM cur GROUP BY offer_code, version, term_key
HAVING bool_and(coalesce(unit IN ('GB', 'GB-Mo', 'GB-month') AND begin_range IS NOT NULL, false))
