-- Attribute names added to or removed from a family between consecutive offer versions.
WITH products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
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
attrs AS (
  SELECT p.offer_code, p.product_family, p.version, k.attribute, count(DISTINCT p.product_key) AS products
  FROM products p, unnest(map_keys(p.attributes)) k(attribute)
  GROUP BY ALL
)
SELECT a.offer_code, a.product_family, a.version, a.attribute, 'added' AS change, CAST(a.products AS BIGINT) AS products
FROM attrs a JOIN versions v ON a.offer_code = v.offer_code AND a.version = v.version
WHERE v.previous_version IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM attrs b WHERE b.offer_code = a.offer_code AND b.product_family IS NOT DISTINCT FROM a.product_family
    AND b.attribute = a.attribute AND b.version = v.previous_version)
UNION ALL
SELECT a.offer_code, a.product_family, v.next_version, a.attribute, 'removed', CAST(a.products AS BIGINT)
FROM attrs a JOIN versions v ON a.offer_code = v.offer_code AND a.version = v.version
WHERE v.next_version IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM attrs b WHERE b.offer_code = a.offer_code AND b.product_family IS NOT DISTINCT FROM a.product_family
    AND b.attribute = a.attribute AND b.version = v.next_version)
