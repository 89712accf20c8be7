-- Late deliveries by weather severity, in the zone that has the most.
-- uses: fact_order_lifecycle dim_zone dim_weather
WITH deliveries AS (
    SELECT zone_label, severity, is_breach
    FROM fact_order_lifecycle
    JOIN dim_zone z ON z.zone_key = customer_zone_key
    JOIN dim_weather ON weather_key = delivery_weather_key
    WHERE delivered_date_key IS NOT NULL
)
SELECT severity, zone_label,
       list_position(['High', 'Medium', 'Low', 'Unknown'], severity) AS severity_rank,
       count(*) AS total_orders, count(*) FILTER (is_breach) AS total_breaches,
       total_breaches / total_orders AS breach_rate
FROM deliveries
WHERE zone_label = (SELECT zone_label FROM deliveries GROUP BY zone_label
                    ORDER BY count_if(is_breach) DESC, zone_label LIMIT 1)
GROUP BY severity, zone_label
