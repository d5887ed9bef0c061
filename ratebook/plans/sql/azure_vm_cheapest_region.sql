-- Cheapest region of each Azure VM meter name by hourly USD base rate.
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
vm AS (SELECT * FROM meters WHERE meter_category = 'Virtual Machines')
SELECT meter_name, arg_min(meter_region, (price_per_unit, meter_region)) AS cheapest_region, min(price_per_unit) AS min_rate,
       max(price_per_unit) AS max_rate, CAST(count(DISTINCT meter_region) AS BIGINT) AS regions
FROM vm WHERE currency = 'USD' AND meter_status = 'Active' AND unit = '1 Hour' AND meter_region IS NOT NULL
  AND meter_region <> '' AND price_per_unit > 0
GROUP BY meter_name
