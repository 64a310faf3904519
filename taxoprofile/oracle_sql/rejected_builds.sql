WITH p AS (
  SELECT build, includes, coalesce(kmer_len, 30) AS k, coalesce(minimizer_len, 21) AS l,
         coalesce(minimizer_spaces, 5) AS s, coalesce(read_length, 50) AS r FROM db_builds
), unknown AS (
  SELECT build, list_sort(list_distinct(list(genome))) AS unknown_genomes
  FROM (SELECT build, unnest(includes) AS genome FROM db_builds) l
  WHERE NOT EXISTS (SELECT 1 FROM genome_catalog c WHERE c.genome = l.genome) GROUP BY build
), judged AS (
  SELECT p.build, coalesce(u.unknown_genomes, []::VARCHAR[]) AS unknown_genomes,
         list_filter([CASE WHEN NOT l <= k THEN 'l<=k' END, CASE WHEN NOT l <= 31 THEN 'l<=31' END,
                      CASE WHEN NOT s * 4 <= l THEN 's<=l/4' END, CASE WHEN NOT r >= k THEN 'r>=k' END], lambda x: x IS NOT NULL) AS broken_rules
  FROM p LEFT JOIN unknown u USING (build)
)
SELECT * FROM judged WHERE len(unknown_genomes) > 0 OR len(broken_rules) > 0
