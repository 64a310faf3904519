WITH fa AS (
  SELECT DISTINCT regexp_extract(file, 'library/([^/]+)', 1) AS genome, file, record_no,
         regexp_replace(regexp_replace(header, '^>', ''), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS header,
         regexp_replace(sequence, '[\r\n]', '', 'g') AS sequence
  FROM genome_records WHERE ends_with(file, '.fna') OR ends_with(file, '.fasta')
), fasta AS (
  SELECT genome, file, record_no, header, regexp_extract(header, '^[^ \t]*') AS seq_id, sequence,
         CAST(length(sequence) AS BIGINT) AS length FROM fa
), tagged AS (
  SELECT f.genome, f.file, f.record_no, '>' || f.header || '|kraken:taxid|' || CAST(c.tax_id AS VARCHAR) AS tagged_header,
         c.tax_id, f.sequence
  FROM fasta f JOIN genome_catalog c USING (genome)
), amap AS (SELECT DISTINCT accession_version, taxid FROM accession_taxa),
cand AS (
  SELECT f.genome, f.file, f.record_no, f.seq_id, m.taxid AS map_taxid,
         regexp_extract(f.header, '\|kraken:taxid\|([0-9]+)', 1) AS tag
  FROM fasta f LEFT JOIN amap m ON m.accession_version = f.seq_id
), res AS (
  SELECT c.*, CASE WHEN tag <> '' THEN CAST(tag AS BIGINT) ELSE map_taxid END AS cand_tax,
         CASE WHEN tag <> '' THEN 'tag' WHEN map_taxid IS NOT NULL THEN 'map' END AS src
  FROM cand c
), known AS (
  SELECT r.*, n.tax_id IS NOT NULL AS ok FROM res r LEFT JOIN tax_nodes n ON n.tax_id = r.cand_tax
)
SELECT file, record_no, seq_id, CASE WHEN ok THEN cand_tax END AS tax_id, CASE WHEN ok THEN src ELSE 'none' END AS source FROM known
