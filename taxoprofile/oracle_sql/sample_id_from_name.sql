SELECT DISTINCT file,
       regexp_replace(regexp_replace(regexp_extract(file, '[^/]*$'), '^.*_', ''), '\.fq\.gz$', '') AS sample_id
FROM fastq_records
