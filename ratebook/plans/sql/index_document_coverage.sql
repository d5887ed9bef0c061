-- The offer index against the documents held, per offer code.
WITH cur AS (
  SELECT o.key AS offer_code, regexp_extract(o.value.currentVersionUrl, '([^/]+)/index\.json$', 1) AS current_version
  FROM offer_index i, unnest(map_entries(i.offers)) x(o)
),
held AS (SELECT offerCode AS offer_code, count(DISTINCT version) AS versions_held, max(version) AS latest_held FROM offer_docs GROUP BY 1),
codes AS (SELECT offer_code FROM cur UNION SELECT offer_code FROM held)
SELECT k.offer_code, c.offer_code IS NOT NULL AS in_index, NULLIF(c.current_version, '') AS current_version,
       CAST(coalesce(h.versions_held, 0) AS BIGINT) AS versions_held, h.latest_held,
       coalesce(EXISTS (SELECT 1 FROM offer_docs d WHERE d.offerCode = k.offer_code AND d.version = c.current_version), false) AS current_held
FROM codes k LEFT JOIN cur c ON c.offer_code = k.offer_code LEFT JOIN held h ON h.offer_code = k.offer_code
