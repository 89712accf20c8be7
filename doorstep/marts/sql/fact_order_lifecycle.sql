-- The order fact as it stands.
-- uses: order_fact_states
SELECT * EXCLUDE (seen) FROM order_fact_states WHERE seen = 'now'
