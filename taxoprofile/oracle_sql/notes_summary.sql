WITH n AS (SELECT DISTINCT * FROM run_notes)
SELECT CAST(count(DISTINCT CASE WHEN stage = 'bracken' AND status <> 'START' THEN sample END) AS BIGINT) AS processed,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed,
       CAST(count(DISTINCT sample) AS BIGINT) AS samples
FROM n
