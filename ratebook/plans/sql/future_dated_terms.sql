-- Terms whose effective date lies after the publication of their document.
WITH t AS (
  SELECT DISTINCT ON (d.offerCode, d.version, tt.key, tk.key)
         d.offerCode AS offer_code, d.version, tt.key AS term_type, tk.key AS term_key,
         CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS effective_date,
         CAST(CAST(d.publicationDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS publication_date
  FROM offer_docs d, unnest(map_entries(d.terms)) a(tt), unnest(map_entries(tt.value)) b(sk),
       unnest(map_entries(sk.value)) c(tk)
  WHERE CAST(CAST(tk.value.effectiveDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) > CAST(CAST(d.publicationDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
)
SELECT offer_code, version, term_type, term_key, effective_date, publication_date,
       CAST(floor(epoch(effective_date - publication_date) / 86400) AS INTEGER) AS days_ahead
FROM t
