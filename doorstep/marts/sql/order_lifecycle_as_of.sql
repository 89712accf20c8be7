-- The order fact as of the cutoff.
-- uses: order_fact_states
SELECT * EXCLUDE (seen) FROM order_fact_states WHERE seen = 'cutoff'
