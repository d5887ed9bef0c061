-- Every Azure meter, of any category, with base rate, yearly price (x 8760) and reservation estimates.
WITH meters AS (
  SELECT DISTINCT ON (c.Currency, m.MeterId)
         c.Currency AS currency, m.MeterId AS meter_id, m.MeterName AS meter_name,
         m.MeterCategory AS meter_category, m.MeterSubCategory AS meter_sub_category,
         m.MeterRegion AS meter_region, m.MeterStatus AS meter_status, m.Unit AS unit,
         CAST(CAST(m.EffectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         m.MeterRates['0'] AS price_per_unit
  FROM rate_cards c, unnest(c.Meters) u(m)

),
priced AS (
  SELECT *, CAST(price_per_unit * 8760 AS DECIMAL(38,10)) AS yearly_price FROM meters
)
SELECT CAST(row_number() OVER (ORDER BY meter_id NULLS FIRST, currency NULLS FIRST) AS BIGINT) AS price_id,
       currency, meter_id, meter_name, meter_category, meter_sub_category, meter_region,
       meter_status, unit, effective_date, price_per_unit, yearly_price,
       CAST(yearly_price AS DOUBLE) * (1.0 / 1.666667) AS one_year_reservation,
       CAST(yearly_price AS DOUBLE) * (1.0 / 1.666667) * (1.0 / 1.5) AS three_year_reservation
FROM priced
