-- after: revenue_star
SELECT * FROM fact
