"""Common table expressions for the reference SQL that states what the jobs return.

The statements run on DuckDB over the raw extracts registered as views under their own
names; they restate the cleaning rules independently of the Spark code and serve as
test oracles.
"""

CTES = r"""
WITH cur AS (
  SELECT order_id, customer_id,
         nullif(lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS order_status,
         order_purchase_timestamp AS purchase_ts,
         order_approved_at AS approved_ts,
         order_delivered_carrier_date AS carrier_ts,
         order_delivered_customer_date AS delivered_ts,
         order_estimated_delivery_date AS estimated_ts,
         CAST(order_purchase_timestamp AS DATE) AS purchase_date,
         CASE WHEN order_delivered_customer_date >= order_purchase_timestamp
              THEN date_diff('day', CAST(order_purchase_timestamp AS DATE),
                             CAST(order_delivered_customer_date AS DATE)) END AS delivery_days,
         updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL) t
  WHERE rn = 1
),
lines AS (SELECT DISTINCT * FROM order_lines),
pays AS (
  SELECT DISTINCT order_id, payment_sequential,
         nullif(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), '') AS payment_type,
         payment_installments, payment_value
  FROM order_payments
),
revs AS (SELECT DISTINCT * FROM order_reviews),
buyer AS (
  SELECT customer_id,
         max(nullif(upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')), '')) AS customer_state,
         max(nullif(lower(regexp_replace(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '')) AS customer_city,
         max(customer_unique_id) AS person
  FROM buyers GROUP BY customer_id
),
buyer_r AS (
  SELECT b.*, r.region AS customer_region
  FROM buyer b LEFT JOIN state_regions r ON r.state_code = b.customer_state
),
prod AS (
  SELECT product_id,
         max(nullif(lower(regexp_replace(product_category_name, '^\s+|\s+$', '', 'g')), '')) AS category,
         max(product_weight_g) AS weight_g
  FROM products GROUP BY product_id
),
sell AS (
  SELECT seller_id, max(upper(regexp_replace(seller_state, '^\s+|\s+$', '', 'g'))) AS seller_state
  FROM sellers GROUP BY seller_id
),
cur_b AS (
  SELECT c.*, b.customer_state, b.customer_region, b.person
  FROM cur c LEFT JOIN buyer_r b USING (customer_id)
)
"""
