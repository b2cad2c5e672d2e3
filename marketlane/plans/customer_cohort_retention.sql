-- Customers by month of first order who order again, per month since.
WITH o AS (SELECT DISTINCT lower(email) AS customer, CAST(date_trunc('month', time) AS DATE) AS month FROM shop_orders),
f AS (SELECT customer, min(month) AS cohort FROM o GROUP BY customer),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS customers,
  any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM o JOIN f USING (customer) JOIN s USING (cohort) GROUP BY cohort, month
