-- SKUs with a product but no price, or prices but no product, within one offer document.
WITH psk AS (
  SELECT DISTINCT d.offerCode AS offer_code, d.version, p.value.sku AS sku
  FROM offer_docs d, unnest(map_entries(d.products)) g(p) WHERE p.value.sku IS NOT NULL
),
tsk AS (
  SELECT d.offerCode AS offer_code, d.version, tk.value.sku AS sku, count(DISTINCT (tt.key, tk.key)) AS term_rows
  FROM offer_docs d, unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk)
  WHERE tk.value.sku IS NOT NULL GROUP BY 1, 2, 3
)
SELECT offer_code, version, sku, 'no_terms' AS kind, CAST(0 AS BIGINT) AS term_rows FROM psk p
WHERE NOT EXISTS (SELECT 1 FROM tsk t WHERE t.offer_code = p.offer_code AND t.version = p.version AND t.sku = p.sku)
UNION ALL
SELECT offer_code, version, sku, 'no_product', CAST(term_rows AS BIGINT) FROM tsk t
WHERE NOT EXISTS (SELECT 1 FROM psk p WHERE t.offer_code = p.offer_code AND t.version = p.version AND t.sku = p.sku)
