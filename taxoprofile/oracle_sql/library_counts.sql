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
)
SELECT genome, CAST(count(DISTINCT file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS sequences, CAST(sum(length(sequence)) AS BIGINT) AS bases FROM tagged GROUP BY genome
