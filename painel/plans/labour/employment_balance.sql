-- after: movements_silver
SELECT * FROM balance
