-- Runs of consecutive offer versions over which a rate key kept the same price.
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
flagged AS (
  SELECT r.offer_code, r.term_type, r.term_key, r.rate_code, r.currency, r.version, r.price_per_unit, v.latest_version,
         CASE WHEN lag(v.ord) OVER w IS NULL OR lag(v.ord) OVER w <> v.ord - 1
                   OR lag(r.price_per_unit) OVER w IS DISTINCT FROM r.price_per_unit THEN 1 ELSE 0 END AS s
  FROM rates r JOIN versions v ON r.offer_code = v.offer_code AND r.version = v.version
  WINDOW w AS (PARTITION BY r.offer_code, r.term_type, r.term_key, r.rate_code, r.currency ORDER BY r.version)
),
runs AS (
  SELECT *, sum(s) OVER (PARTITION BY offer_code, term_type, term_key, rate_code, currency ORDER BY version
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT offer_code, term_type, term_key, rate_code, currency, min(version) AS valid_from_version,
       max(version) AS valid_to_version, CAST(count(*) AS BIGINT) AS versions, any_value(price_per_unit) AS price_per_unit,
       max(version) = any_value(latest_version) AS is_current
FROM runs GROUP BY offer_code, term_type, term_key, rate_code, currency, run
