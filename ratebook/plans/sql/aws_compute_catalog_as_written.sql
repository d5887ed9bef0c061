-- EC2 on-demand compute prices in the legacy form: exact family names, 365 periods.
WITH rates AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key, pd.key, pp.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         pd.key AS rate_code, pp.key AS currency, tk.value.sku AS sku,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         tk.value.termAttributes['LeaseContractLength'] AS lease_contract_length,
         tk.value.termAttributes['OfferingClass'] AS offering_class,
         tk.value.termAttributes['PurchaseOption'] AS purchase_option,
         pd.value.description AS price_description, pd.value.unit AS unit,
         CAST(pp.value AS DECIMAL(20,10)) AS price_per_unit
  FROM offer_docs d,
       unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk), unnest(map_entries(tk.value.priceDimensions)) e(pd),
       unnest(map_entries(pd.value.pricePerUnit)) f(pp)
  WHERE d.offerCode = 'AmazonEC2' AND tt.key = 'OnDemand'
),
products AS (
  SELECT DISTINCT ON (d.offerCode, d.version, p.key)
         d.offerCode AS offer_code, d.version, p.value.sku AS sku,
         p.value.productFamily AS product_family,
         p.value.attributes['marketoption'] AS market_option,
         p.value.attributes['servicecode'] AS service_code,
         p.value.attributes['location'] AS location,
         p.value.attributes['instanceType'] AS instance_type,
         p.value.attributes['tenancy'] AS tenancy,
         p.value.attributes['operatingSystem'] AS operating_system
  FROM offer_docs d, unnest(map_entries(d.products)) g(p)
  WHERE d.offerCode = 'AmazonEC2'
    AND p.value.productFamily IN ('Compute Instance', 'Compute Instance(bare metal)')
)
SELECT CAST(row_number() OVER (ORDER BY r.sku, r.version, r.term_key, r.rate_code, r.currency) AS BIGINT) AS price_id,
       r.offer_code, r.version, r.sku, r.term_type, r.term_key, r.rate_code, r.currency, r.effective_date,
       r.lease_contract_length, r.offering_class, r.purchase_option, r.price_description, r.unit,
       r.price_per_unit, p.product_family, p.market_option, p.service_code, p.location,
       p.instance_type, p.tenancy, p.operating_system,
       CAST(r.price_per_unit * 365 AS DECIMAL(38,10)) AS yearly_price
FROM rates r JOIN products p ON r.offer_code = p.offer_code AND r.version = p.version AND r.sku = p.sku
