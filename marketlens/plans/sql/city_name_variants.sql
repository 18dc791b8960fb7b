-- Spelling variants of city names per state under one normalised name.
WITH s AS (SELECT 'customer' AS role, customer_state AS state, customer_city AS city FROM customers
           UNION ALL SELECT 'seller', seller_state, seller_city FROM sellers),
c AS (SELECT role, state, city, count(*) AS n,
             strip_accents(lower(regexp_replace(trim(city), '\s+', ' ', 'g'))) AS normalized_city FROM s GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY role, state, normalized_city ORDER BY n DESC, city) AS t FROM c)
SELECT role, state, normalized_city, sum(n)::BIGINT AS rows, count(*)::BIGINT AS variants,
       max(city) FILTER (WHERE t = 1) AS top_spelling
FROM k GROUP BY 1, 2, 3
