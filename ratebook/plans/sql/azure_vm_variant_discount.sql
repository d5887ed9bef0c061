-- Spot and Low Priority discounts against the regular VM meter of the same size, region and unit.
WITH meters AS (
  SELECT DISTINCT ON (c.Currency, m.MeterId)
         c.Currency AS currency, m.MeterId AS meter_id, m.MeterName AS meter_name,
         m.MeterCategory AS meter_category, m.MeterSubCategory AS meter_sub_category,
         m.MeterRegion AS meter_region, m.MeterStatus AS meter_status, m.Unit AS unit,
         CAST(CAST(m.EffectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         m.MeterRates['0'] AS price_per_unit,
         CAST(m.MeterRates['0'] * 8760 AS DECIMAL(38,10)) AS yearly_price
  FROM rate_cards c, unnest(c.Meters) u(m)
),
vm AS (SELECT * FROM meters WHERE meter_category = 'Virtual Machines'),
t AS (
  SELECT *, CASE WHEN meter_name LIKE '% Spot' THEN 'Spot' WHEN meter_name LIKE '% Low Priority' THEN 'Low Priority' END AS variant,
         CASE WHEN meter_name LIKE '% Spot' THEN meter_name[1:length(meter_name) - 5]
              WHEN meter_name LIKE '% Low Priority' THEN meter_name[1:length(meter_name) - 13] ELSE meter_name END AS base_name
  FROM vm WHERE meter_status = 'Active' AND meter_region IS NOT NULL AND price_per_unit > 0
),
v AS (SELECT currency, meter_region, base_name, unit, variant, min(price_per_unit) AS variant_rate FROM t WHERE variant IS NOT NULL GROUP BY ALL),
g AS (SELECT currency, meter_region, base_name, unit, min(price_per_unit) AS regular_rate FROM t WHERE variant IS NULL GROUP BY ALL)
SELECT v.currency, v.meter_region, v.base_name, v.variant, v.unit, v.variant_rate, g.regular_rate,
       1 - CAST(v.variant_rate AS DOUBLE) / CAST(g.regular_rate AS DOUBLE) AS discount
FROM v JOIN g ON v.currency = g.currency AND v.meter_region = g.meter_region AND v.base_name = g.base_name AND v.unit = g.unit
