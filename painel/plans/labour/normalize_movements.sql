-- after: movements_silver
SELECT * FROM silver_movements
