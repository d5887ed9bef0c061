-- Azure meters zipped by position with offer terms, nothing de-duplicated (ids 1..N in no set order).
WITH zipped AS (
  SELECT c.Currency AS currency, c.Meters[i] AS m
  FROM rate_cards c, range(1, greatest(len(c.Meters), len(c.OfferTerms)) + 1) r(i)
  WHERE c.Meters IS NOT NULL AND c.OfferTerms IS NOT NULL
)
SELECT CAST(row_number() OVER () AS BIGINT) AS price_id,
       currency, m.MeterId AS meter_id, m.MeterName AS meter_name,
       m.MeterCategory AS meter_category, m.MeterSubCategory AS meter_sub_category,
       m.MeterRegion AS meter_region, m.MeterStatus AS meter_status, m.Unit AS unit,
       CAST(CAST(m.EffectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
       m.MeterRates['0'] AS price_per_unit
FROM zipped
