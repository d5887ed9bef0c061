-- Instance prices more than three residual standard deviations from the size model.
WITH ec2_rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, tk.value.sku AS sku,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         tk.value.termAttributes['LeaseContractLength'] AS lease_contract_length,
         tk.value.termAttributes['OfferingClass'] AS offering_class,
         tk.value.termAttributes['PurchaseOption'] AS purchase_option,
         pd.value.description AS price_description, pd.value.unit AS unit,
         CAST(pd.value.beginRange AS DECIMAL(28,10)) AS begin_range,
         CAST(NULLIF(pd.value.endRange, 'Inf') AS DECIMAL(28,10)) AS end_range,
         CAST(pp.value AS DECIMAL(20,10)) AS price_per_unit
  FROM offer_docs d,
       unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk), unnest(map_entries(tk.value.priceDimensions)) e(pd),
       unnest(map_entries(pd.value.pricePerUnit)) f(pp)
  WHERE d.offerCode = 'AmazonEC2' AND tt.key = 'OnDemand'
),
ec2_products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.key AS product_key, p.value.sku AS sku,
         p.value.productFamily AS product_family, p.value.attributes AS attributes
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonEC2' AND regexp_replace(p.value.productFamily, '\s+', '', 'g') IN ('ComputeInstance', 'ComputeInstance(baremetal)')
),
compute AS (
  SELECT r.*, p.product_family, p.attributes['location'] AS location, p.attributes['instanceType'] AS instance_type,
         p.attributes['tenancy'] AS tenancy, p.attributes['operatingSystem'] AS operating_system,
         p.attributes['vcpu'] AS vcpu_text, p.attributes['memory'] AS memory_text,
         p.attributes['preInstalledSw'] AS pre_installed_sw, p.attributes['capacitystatus'] AS capacity_status,
         CAST(r.price_per_unit * 8760 AS DECIMAL(38,10)) AS yearly_price
  FROM ec2_rates r JOIN ec2_products p ON r.version = p.version AND r.sku = p.sku
),
latest_compute AS (SELECT * FROM compute WHERE version = (SELECT max(version) FROM compute)),
ppv AS (
  SELECT version, term_key, rate_code, sku, instance_type, location, operating_system, price_per_unit,
         CASE WHEN regexp_full_match(vcpu_text, '[0-9]+') THEN TRY_CAST(vcpu_text AS INTEGER) END AS vcpu,
         CASE WHEN regexp_full_match(memory_text, '[0-9][0-9,]*(\.[0-9]+)? GiB')
              THEN TRY_CAST(replace(regexp_extract(memory_text, '^([0-9][0-9,]*(\.[0-9]+)?) GiB$', 1), ',', '') AS DOUBLE) END AS memory_gib
  FROM latest_compute WHERE currency = 'USD' AND unit = 'Hrs'
),
d AS (
  SELECT *, ln(CAST(price_per_unit AS DOUBLE)) AS y, ln(CAST(vcpu AS DOUBLE)) AS x1, ln(memory_gib) AS x2
  FROM ppv WHERE price_per_unit > 0 AND vcpu > 0 AND memory_gib > 0
),
m AS (SELECT operating_system, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my FROM d GROUP BY operating_system),
s AS (
  SELECT m.operating_system, any_value(m.n) AS n, any_value(m.m1) AS m1, any_value(m.m2) AS m2, any_value(m.my) AS my,
         sum((x1 - m1) * (x1 - m1)) AS s11, sum((x2 - m2) * (x2 - m2)) AS s22, sum((x1 - m1) * (x2 - m2)) AS s12,
         sum((x1 - m1) * (y - my)) AS s1y, sum((x2 - m2) * (y - my)) AS s2y, sum((y - my) * (y - my)) AS syy
  FROM d JOIN m ON d.operating_system IS NOT DISTINCT FROM m.operating_system GROUP BY m.operating_system
),
c AS (
  SELECT *, CASE WHEN n >= 3 AND s11 > 0 AND s22 > 0 AND s11 * s22 - s12 * s12 > 1e-10 * s11 * s22
                 THEN (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) END AS b1,
            CASE WHEN n >= 3 AND s11 > 0 AND s22 > 0 AND s11 * s22 - s12 * s12 > 1e-10 * s11 * s22
                 THEN (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) END AS b2
  FROM s
),
fit AS (
  SELECT operating_system, CAST(n AS BIGINT) AS n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS vcpu_coef, b2 AS memory_coef,
         CASE WHEN b1 IS NOT NULL AND syy > 0 THEN 1 - greatest(syy - b1 * s1y - b2 * s2y, 0) / syy END AS r2,
         CASE WHEN b1 IS NOT NULL THEN sqrt(greatest(syy - b1 * s1y - b2 * s2y, 0) / n) END AS residual_sd
  FROM c
),
scored AS (
  SELECT d.*, f.intercept + f.vcpu_coef * d.x1 + f.memory_coef * d.x2 AS fitted, f.residual_sd
  FROM d JOIN fit f ON d.operating_system IS NOT DISTINCT FROM f.operating_system WHERE f.vcpu_coef IS NOT NULL
)
SELECT version, term_key, rate_code, sku, instance_type, location, operating_system, price_per_unit,
       exp(fitted) AS fitted_price, y - fitted AS residual
FROM scored WHERE abs(y - fitted) > 3 * residual_sd
