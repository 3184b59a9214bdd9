-- after: jobs_silver
SELECT * FROM silver_jobs
