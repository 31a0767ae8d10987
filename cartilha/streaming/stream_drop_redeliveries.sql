SELECT DISTINCT * FROM accepted_deliveries
