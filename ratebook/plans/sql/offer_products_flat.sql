-- Products of every offer document, one row per (offer, version, product key).
WITH products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
)
SELECT offer_code, version, product_key, sku, product_family, attributes FROM products
