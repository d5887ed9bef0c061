-- Azure meters occurring more than once in a currency, and whether the copies agree.
WITH e AS (
  SELECT c.Currency AS currency, m.MeterId AS meter_id,
         md5(CAST(to_json({'f': struct_pack(a := m.MeterId, b := m.MeterName, c := m.MeterCategory, d := m.MeterSubCategory,
               e := m.MeterRegion, g := m.MeterStatus, h := m.Unit, i := m.EffectiveDate, j := m.IncludedQuantity),
               'r': list_sort(map_entries(m.MeterRates))}) AS VARCHAR)) AS fp
  FROM rate_cards c, unnest(c.Meters) u(m) WHERE m.MeterId IS NOT NULL
)
SELECT currency, meter_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT fp) AS BIGINT) AS variants,
       count(DISTINCT fp) = 1 AS agree
FROM e GROUP BY currency, meter_id HAVING count(*) > 1
