SELECT DATE '2024-01-30'
