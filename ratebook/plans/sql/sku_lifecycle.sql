-- First and last version of each product SKU, gaps in between, and retirement.
WITH versions AS (
  SELECT offer_code, version,
         lag(version) OVER (PARTITION BY offer_code ORDER BY version) AS previous_version,
         lead(version) OVER (PARTITION BY offer_code ORDER BY version) AS next_version,
         row_number() OVER (PARTITION BY offer_code ORDER BY version) AS ord,
         max(version) OVER (PARTITION BY offer_code) AS latest_version,
         min(version) OVER (PARTITION BY offer_code) AS first_version
  FROM (SELECT DISTINCT offerCode AS offer_code, version FROM offer_docs)
),
held AS (
  SELECT DISTINCT d.offerCode AS offer_code, d.version, p.value.sku AS sku
  FROM offer_docs d, unnest(map_entries(d.products)) g(p) WHERE p.value.sku IS NOT NULL
)
SELECT h.offer_code, h.sku, min(h.version) AS first_version, max(h.version) AS last_version,
       CAST(count(*) AS BIGINT) AS versions_present,
       count(*) < max(v.ord) - min(v.ord) + 1 AS has_gap,
       max(h.version) < any_value(v.latest_version) AS retired
FROM held h JOIN versions v ON h.offer_code = v.offer_code AND h.version = v.version
GROUP BY h.offer_code, h.sku
