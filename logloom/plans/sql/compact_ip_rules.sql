WITH {{split_rules}},
reached AS (
  SELECT province, ip_start, ip_end,
         max(ip_end) OVER (PARTITION BY province ORDER BY ip_start, ip_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM parsed_rules WHERE ip_start <= ip_end
),
runs AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR ip_start - 1 > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY province ORDER BY ip_start, ip_end ROWS UNBOUNDED PRECEDING) AS run_no
  FROM reached
)
SELECT province, min(ip_start) AS ip_start, max(ip_end) AS ip_end FROM runs GROUP BY province, run_no
