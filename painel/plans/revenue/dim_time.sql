-- after: revenue_star
SELECT * FROM dim_time
