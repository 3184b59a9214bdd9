-- after: revenue_star
SELECT * FROM scanned
