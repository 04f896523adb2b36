WITH
-- @warehouse
, people AS (
    SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.p_ts) AS DATE) AS m
    FROM rdl_orders o JOIN customers c ON c.customer_id = o.customer_id WHERE o.errors = '' AND o.p_ts IS NOT NULL),
cohorts AS (SELECT person, min(m) AS cohort_month FROM people GROUP BY person)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, p.m) AS INTEGER) AS months_since,
       count(*) AS active_people, max(s.n) AS cohort_size
FROM people p JOIN cohorts c USING (person)
JOIN (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month) s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
