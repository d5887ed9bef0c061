-- Azure meters per currency, category and status: counts, names, regions and missing base rates.
WITH meters AS (
  SELECT DISTINCT ON (c.Currency, m.MeterId)
         c.Currency AS currency, m.MeterId AS meter_id, m.MeterName AS meter_name,
         m.MeterCategory AS meter_category, m.MeterSubCategory AS meter_sub_category,
         m.MeterRegion AS meter_region, m.MeterStatus AS meter_status, m.Unit AS unit,
         CAST(CAST(m.EffectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         m.MeterRates['0'] AS price_per_unit,
         CAST(m.MeterRates['0'] * 8760 AS DECIMAL(38,10)) AS yearly_price
  FROM rate_cards c, unnest(c.Meters) u(m)
)
SELECT currency, meter_category, meter_status, CAST(count(*) AS BIGINT) AS meters, CAST(count(DISTINCT meter_name) AS BIGINT) AS names,
       CAST(count(DISTINCT NULLIF(meter_region, '')) AS BIGINT) AS regions,
       CAST(count(*) FILTER (WHERE price_per_unit IS NULL) AS BIGINT) AS without_base_rate,
       CAST(count(*) FILTER (WHERE price_per_unit = 0) AS BIGINT) AS zero_rate, max(price_per_unit) AS max_rate
FROM meters GROUP BY ALL
