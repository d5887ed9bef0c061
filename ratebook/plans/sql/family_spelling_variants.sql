-- Product families whose names differ only in white space.
WITH products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
),
s AS (
  SELECT offer_code, regexp_replace(product_family, '\s+', '', 'g') AS family_key, product_family,
         count(*) AS products, count(DISTINCT version) AS versions
  FROM products WHERE product_family IS NOT NULL GROUP BY offer_code, product_family
)
SELECT offer_code, family_key, product_family, CAST(products AS BIGINT) AS products, CAST(versions AS BIGINT) AS versions
FROM s QUALIFY count(*) OVER (PARTITION BY offer_code, family_key) >= 2
