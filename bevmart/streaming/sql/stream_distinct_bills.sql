SELECT DISTINCT * FROM billing WHERE billing_id IS NOT NULL AND date IS NOT NULL
