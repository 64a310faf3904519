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
), h AS (SELECT sample_id, length, count(*) AS cnt FROM reads GROUP BY sample_id, length),
s AS (SELECT sample_id, greatest(max(length), 201) - 1 AS hi FROM h GROUP BY sample_id),
ks AS (SELECT sample_id, unnest(generate_series(20, hi)) AS k FROM s),
totals AS (
  SELECT ks.sample_id, CAST(ks.k AS BIGINT) AS k,
         CAST(sum(greatest(h.length - ks.k + 1, 0) * h.cnt) AS BIGINT) AS kmer_count
  FROM ks JOIN h USING (sample_id) GROUP BY ks.sample_id, ks.k
)
SELECT sample_id, k, kmer_count,
       CASE WHEN xp IS NULL AND xn IS NULL THEN NULL
            WHEN xp IS NULL THEN (yn - y) / (xn - x)
            WHEN xn IS NULL THEN (y - yp) / (x - xp)
            WHEN x - xp = xn - x THEN (yn - yp) / (2.0 * (x - xp))
            ELSE ((x - xp) * (x - xp) * yn + ((xn - x) * (xn - x) - (x - xp) * (x - xp)) * y - (xn - x) * (xn - x) * yp)
                 / ((x - xp) * (xn - x) * ((x - xp) + (xn - x))) END AS dkmer_dk
FROM (
  SELECT sample_id, k, kmer_count, CAST(k AS DOUBLE) AS x, CAST(kmer_count AS DOUBLE) AS y,
         CAST(lag(k) OVER w AS DOUBLE) AS xp, CAST(lag(kmer_count) OVER w AS DOUBLE) AS yp,
         CAST(lead(k) OVER w AS DOUBLE) AS xn, CAST(lead(kmer_count) OVER w AS DOUBLE) AS yn
  FROM totals WINDOW w AS (PARTITION BY sample_id ORDER BY k)
) t
