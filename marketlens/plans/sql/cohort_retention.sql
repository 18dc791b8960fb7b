-- Persons by month of first order, counted again in each later month they ordered.
WITH o AS (SELECT DISTINCT * FROM order_headers),
a AS (SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
      FROM o JOIN customers c ON o.customer_id = c.customer_id),
f AS (SELECT person, min(month) AS cohort FROM a GROUP BY 1),
x AS (SELECT f.cohort, (year(a.month) - year(f.cohort)) * 12 + month(a.month) - month(f.cohort) AS k, a.person
      FROM a JOIN f ON a.person = f.person),
g AS (SELECT cohort, k, count(DISTINCT person)::HUGEINT AS active FROM x GROUP BY 1, 2),
s AS (SELECT cohort, count(*)::HUGEINT AS size FROM f GROUP BY 1)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.k::INTEGER AS month_offset, s.size::BIGINT AS cohort_size,
       g.active::BIGINT AS active_people,
       (((20000 * g.active + s.size) // (2 * s.size))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS retention_percent
FROM g JOIN s ON g.cohort = s.cohort
