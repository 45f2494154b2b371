-- star
, sums AS (
  SELECT coalesce((SELECT sum(amount) FROM p), 0)::DECIMAL(25,2) AS all_payments,
         coalesce((SELECT sum(amount) FROM fact_payment), 0)::DECIMAL(25,2) AS star_payments,
         coalesce((SELECT sum(total_amount) FROM agg_payment_by_customer_month), 0)
           ::DECIMAL(25,2) AS rollup_total,
         coalesce((SELECT sum(amount) FROM fact_payment
                   WHERE payment_date_id NOT IN (SELECT date_id FROM dim_date)), 0)
           ::DECIMAL(25,2) AS off_calendar
)
SELECT all_payments, star_payments, rollup_total, off_calendar,
       (all_payments - star_payments)::DECIMAL(25,2) AS dropped
FROM sums
