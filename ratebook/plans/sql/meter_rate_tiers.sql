-- Every tier of every Azure meter rate map, ranked by threshold.
WITH tiers AS (
  SELECT DISTINCT ON (c.Currency, m.MeterId, t.key)
         c.Currency AS currency, m.MeterId AS meter_id, t.key AS tier_key,
         TRY_CAST(t.key AS DECIMAL(28,10)) AS tier_start, t.value AS rate,
         m.MeterName AS meter_name, m.MeterCategory AS meter_category, m.Unit AS unit
  FROM rate_cards c, unnest(c.Meters) u(m), unnest(map_entries(m.MeterRates)) x(t)
)
SELECT currency, meter_id, tier_key, tier_start,
       CAST(row_number() OVER (PARTITION BY currency, meter_id ORDER BY tier_start NULLS LAST, tier_key) AS INTEGER) AS tier_rank,
       rate, meter_name, meter_category, unit FROM tiers
