WITH RECURSIVE tax AS (
  SELECT n.tax_id, n.parent_id, n.rank,
         regexp_replace(s.name_txt, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS name
  FROM tax_nodes n LEFT JOIN (SELECT * FROM tax_names WHERE name_class = 'scientific name') s USING (tax_id)
), walk AS (
  SELECT tax_id, parent_id, rank, name, [tax_id] AS path,
         CASE WHEN rank IN ('superkingdom', 'domain') THEN 'D' ELSE 'R' END AS letter, 0 AS dist
  FROM tax WHERE tax_id = 1
  UNION ALL
  SELECT t.tax_id, t.parent_id, t.rank, t.name, list_append(w.path, t.tax_id),
         CASE t.rank WHEN 'superkingdom' THEN 'D' WHEN 'domain' THEN 'D' WHEN 'kingdom' THEN 'K' WHEN 'phylum' THEN 'P'
                     WHEN 'class' THEN 'C' WHEN 'order' THEN 'O' WHEN 'family' THEN 'F' WHEN 'genus' THEN 'G'
                     WHEN 'species' THEN 'S' ELSE w.letter END,
         CASE WHEN t.rank IN ('superkingdom', 'domain', 'kingdom', 'phylum', 'class', 'order', 'family', 'genus', 'species') THEN 0 ELSE w.dist + 1 END
  FROM tax t JOIN walk w ON t.parent_id = w.tax_id WHERE t.tax_id <> 1
)
SELECT tax_id, parent_id, rank, name, CAST(path AS BIGINT[]) AS path, CAST(len(path) - 1 AS BIGINT) AS depth,
       CAST(row_number() OVER (ORDER BY path) AS BIGINT) AS preorder,
       CASE WHEN tax_id = 1 THEN 'R' WHEN dist = 0 THEN letter ELSE letter || CAST(dist AS VARCHAR) END AS rank_code
FROM walk
