SELECT n.tax_id, n.parent_id, n.rank, regexp_replace(s.name_txt, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS name
FROM tax_nodes n LEFT JOIN (SELECT * FROM tax_names WHERE name_class = 'scientific name') s USING (tax_id)
