WITH rec AS (
  SELECT DISTINCT file, record_no,
         regexp_replace(header, chr(13) || '$', '') AS header,
         regexp_replace(sequence, chr(13) || '$', '') AS sequence,
         regexp_replace(quality, chr(13) || '$', '') AS quality
  FROM fastq_records
), reads AS (
  SELECT regexp_replace(regexp_replace(regexp_extract(file, '[^/]*$'), '^.*_', ''), '\.fq\.gz$', '') AS sample_id,
         file, record_no,
         regexp_extract(substr(header, 2), '^[^ \t]*') AS read_id,
         substr(header, 2) AS header, sequence, quality,
         CAST(length(sequence) AS BIGINT) AS length
  FROM rec
  WHERE header LIKE '@%' AND sequence IS NOT NULL AND sequence <> ''
    AND quality IS NOT NULL AND quality <> '' AND length(sequence) = length(quality)
)
SELECT sample_id, length, count(*) AS count FROM reads GROUP BY sample_id, length
