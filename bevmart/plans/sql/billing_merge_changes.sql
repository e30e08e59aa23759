SELECT * FROM corrected_billing
