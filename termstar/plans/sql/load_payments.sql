SELECT * FROM accepted_payments
