WITH abd AS (
  SELECT regexp_extract(file, '([^/]+)/[^/]*$', 1) AS sample_id,
         regexp_replace(regexp_extract(file, '[^/]*$'), '\.tsv$', '') AS rank,
         name, taxonomy_id, taxonomy_lvl, kraken_assigned_reads, added_reads, new_est_reads,
         CAST(fraction_total_reads AS DOUBLE) AS fraction_total_reads
  FROM abundance_rows
), std AS (
  SELECT sample_id, rank, 'kraken_bracken' AS classifier, name AS clade, CAST(taxonomy_id AS BIGINT) AS tax_id,
         CASE WHEN fraction_total_reads IS NULL OR isnan(fraction_total_reads) THEN 0.0
              WHEN fraction_total_reads >= 0.001 THEN fraction_total_reads ELSE 0.0 END AS abundance
  FROM abd
), norm AS (
  SELECT sample_id, rank,
         regexp_replace(classifier, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS classifier,
         regexp_replace(clade, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS clade,
         regexp_replace(CAST(tax_id AS VARCHAR), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS tax_id,
         abundance
  FROM std
), summed AS (
  SELECT sample_id, rank, classifier, clade, tax_id, sum(abundance) AS abundance
  FROM norm GROUP BY sample_id, rank, classifier, clade, tax_id
), samples AS (SELECT DISTINCT sample_id FROM abd),
merged AS (
  SELECT k.rank, k.classifier, k.clade, k.tax_id, s.sample_id, coalesce(v.abundance, 0.0) AS abundance
  FROM (SELECT DISTINCT rank, classifier, clade, tax_id FROM summed) k
  CROSS JOIN samples s
  LEFT JOIN summed v ON v.rank = k.rank AND v.sample_id = s.sample_id
       AND v.classifier IS NOT DISTINCT FROM k.classifier AND v.clade IS NOT DISTINCT FROM k.clade
       AND v.tax_id IS NOT DISTINCT FROM k.tax_id
)
SELECT a.sample_id, a.rank, a.taxonomy_id, a.fraction_total_reads, CASE WHEN a.fraction_total_reads IS NULL OR isnan(a.fraction_total_reads) THEN 0.0 WHEN a.fraction_total_reads >= 0.001 THEN a.fraction_total_reads ELSE 0.0 END AS abundance FROM abd a
