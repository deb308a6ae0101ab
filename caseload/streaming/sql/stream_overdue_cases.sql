WITH opened AS (SELECT nu_notific, min(changed_at) AS opened_at FROM {{messages}} GROUP BY ALL)
SELECT nu_notific AS nu_notific, opened_at AS opened_at, rev_id AS rev_id, co_uni_not AS co_uni_not
FROM {{latest_messages}} JOIN opened USING (nu_notific)
WHERE tp_oper != 'D' AND hospital AND evolucao IS NULL
  AND opened_at + INTERVAL 1440 HOUR < (SELECT max(changed_at) FROM revisions)
