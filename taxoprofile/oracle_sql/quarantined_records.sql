WITH rec AS (
  SELECT DISTINCT file, record_no,
         regexp_replace(header, chr(13) || '$', '') AS header,
         regexp_replace(sequence, chr(13) || '$', '') AS sequence,
         regexp_replace(quality, chr(13) || '$', '') AS quality
  FROM fastq_records
), judged AS (
  SELECT file, record_no, sequence, quality,
         CASE WHEN header IS NULL OR NOT starts_with(header, '@') THEN 'bad header'
              WHEN sequence IS NULL OR sequence = '' THEN 'no sequence'
              WHEN quality IS NULL OR quality = '' THEN 'no quality'
              WHEN length(sequence) <> length(quality) THEN 'length mismatch' END AS reason
  FROM rec
)
SELECT file, record_no, reason, CAST(length(sequence) AS BIGINT) AS seq_length, CAST(length(quality) AS BIGINT) AS qual_length
FROM judged WHERE reason IS NOT NULL
