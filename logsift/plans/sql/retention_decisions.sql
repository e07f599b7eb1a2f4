-- Which indices the enabled lifecycle policies delete as of 2026-03-14.
WITH matched AS (
    SELECT i.index_name, p.policy_name, p.delete_after_days,
           row_number() OVER (PARTITION BY i.index_name ORDER BY p.priority DESC, p.policy_name) AS rn
    FROM index_inventory i
    JOIN retention_policies p
      ON p.enabled
     AND i.index_name LIKE replace(replace(replace(p.index_pattern, '%', '\%'), '_', '\_'), '*', '%') ESCAPE '\'
), chosen AS (
    SELECT index_name, policy_name, delete_after_days FROM matched WHERE rn = 1
), dated AS (
    SELECT i.index_name, c.policy_name, c.delete_after_days,
           CASE WHEN length(i.index_name) >= 11
                 AND substr(i.index_name, length(i.index_name) - 10, 1) = '-'
                 AND regexp_full_match(right(i.index_name, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(right(i.index_name, 10), '%Y-%m-%d') AS DATE) END AS index_date
    FROM index_inventory i LEFT JOIN chosen c USING (index_name)
)
SELECT index_name, policy_name, index_date,
       coalesce(policy_name IS NOT NULL AND delete_after_days IS NOT NULL AND index_date IS NOT NULL
                AND NOT starts_with(index_name, '.')
                AND index_date <= DATE '2026-03-14' - CAST(delete_after_days AS INTEGER), false) AS "delete"
FROM dated
