WITH named AS (
  SELECT DISTINCT src_seq, evolucao, {{normalized: piece}} AS condition
  FROM (SELECT src_seq, evolucao, unnest(string_split_regex(morb_desc, '[,;/]')) AS piece FROM stored_cases)
)
SELECT condition, count(*) AS cases, {{deaths}} AS deaths, {{death_rate}} AS death_rate
FROM named
WHERE condition != ''
GROUP BY ALL
