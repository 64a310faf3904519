WITH n AS (SELECT DISTINCT * FROM run_notes WHERE status <> 'START'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample, stage, rank
             ORDER BY noted_at DESC, CASE status WHEN 'FAIL' THEN 3 WHEN 'SKIP' THEN 2 WHEN 'OK' THEN 1 ELSE 0 END DESC, message DESC) AS rn,
         count(*) OVER (PARTITION BY sample, stage, rank) AS attempts
  FROM n
)
SELECT sample, stage, rank, status, message, noted_at, CAST(attempts AS BIGINT) AS attempts FROM ranked WHERE rn = 1
