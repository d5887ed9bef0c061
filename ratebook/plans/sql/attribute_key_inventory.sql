-- Attribute names per offer and family, with coverage and distinct values.
WITH products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
),
fam AS (SELECT offer_code, product_family, count(*) AS family_products FROM products GROUP BY 1, 2),
att AS (
  SELECT p.offer_code, p.product_family, a.key AS attribute, count(*) AS products, count(DISTINCT a.value) AS distinct_values
  FROM products p, unnest(map_entries(p.attributes)) x(a) GROUP BY 1, 2, 3
)
SELECT a.offer_code, a.product_family, a.attribute, CAST(a.products AS BIGINT) AS products,
       CAST(f.family_products AS BIGINT) AS family_products, CAST(a.products AS DOUBLE) / f.family_products AS coverage,
       CAST(a.distinct_values AS BIGINT) AS distinct_values
FROM att a JOIN fam f ON a.offer_code = f.offer_code AND a.product_family IS NOT DISTINCT FROM f.product_family
