-- Connected components of machine names linked by intake rows, labelled by their smallest node.
WITH RECURSIVE clean AS (
  SELECT NULLIF(regexp_replace(regexp_replace(regexp_replace(sku_azure, '^\s+|\s+$', '', 'g'), ' - Expired$', ''), '^\s+|\s+$', '', 'g'), '') AS sku_azure,
         NULLIF(lower(regexp_replace(sku_aws, '^\s+|\s+$', '', 'g')), '') AS sku_aws
  FROM intake_sheet
),
nodes AS (
  SELECT DISTINCT 'AWS:' || sku_aws AS node FROM clean WHERE sku_aws IS NOT NULL
  UNION SELECT DISTINCT 'Azure:' || sku_azure FROM clean WHERE sku_azure IS NOT NULL
),
pairs AS (SELECT DISTINCT 'AWS:' || sku_aws AS a, 'Azure:' || sku_azure AS b FROM clean WHERE sku_aws IS NOT NULL AND sku_azure IS NOT NULL),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
),
comp AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT CASE WHEN node LIKE 'AWS:%' THEN 'AWS' ELSE 'Azure' END AS vendor,
       substring(node, strpos(node, ':') + 1) AS sku, component,
       CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size
FROM comp
