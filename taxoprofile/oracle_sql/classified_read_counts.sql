WITH rep AS (
  SELECT DISTINCT regexp_extract(file, '([^/]+)/[^/]*$', 1) AS sample_id, line_no, CAST(pct AS DOUBLE) AS pct,
         clade_reads, direct_reads, rank_code, tax_id,
         CAST(floor(length(regexp_extract(name, '^ *')) / 2) AS BIGINT) AS depth,
         regexp_replace(name, '^ +| +$', '', 'g') AS name
  FROM clade_reports
), counts AS (
  SELECT sample_id,
         CAST(coalesce(arg_min(clade_reads, line_no) FILTER (WHERE rank_code = 'R' AND tax_id = 1), 0) AS BIGINT) AS classified_reads
  FROM rep GROUP BY sample_id
)
SELECT sample_id, classified_reads, classified_reads > 0 AS proceed FROM counts
