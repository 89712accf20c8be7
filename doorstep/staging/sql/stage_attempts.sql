-- Delivery attempts without their copies.
SELECT DISTINCT * FROM delivery_attempts
