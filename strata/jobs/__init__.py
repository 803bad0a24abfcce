"""End-to-end jobs and business rules for the order, customer, payment and sales feeds."""
