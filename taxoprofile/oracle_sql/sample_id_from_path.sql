SELECT DISTINCT file,
       regexp_replace(replace(substr(file, length('/seq/raw/') + 1), '/', '__'), '\.fq\.gz$', '') AS sample_id
FROM fastq_records WHERE starts_with(file, '/seq/raw/')
