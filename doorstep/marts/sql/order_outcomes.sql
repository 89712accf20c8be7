-- Orders as they stand, with their outcomes and their place in the calendar and the clean window.
-- uses: order_states
SELECT *,
       purchased_at::DATE BETWEEN '2017-01-01' AND '2018-08-31' AS is_bought_in_window,
       coalesce(year(delivered_at) BETWEEN 2016 AND 2018, false) AS is_delivered
FROM order_states
WHERE seen = 'now'
