-- Report 1: distinct hired ids per department and job label, one column per
-- quarter (UTC), all years pooled.  The job label is matched on department_id,
-- the report's established definition.  Table names are bound as parameters.
WITH matches AS (
  SELECT d.department, j.job, quarter(e.datetime) AS quarter, e.id
  FROM IDENTIFIER(:hired_employees) e
  JOIN IDENTIFIER(:departments) d ON d.id = e.department_id
  JOIN IDENTIFIER(:jobs) j ON j.id = e.department_id
  WHERE d.department IS NOT NULL AND j.job IS NOT NULL AND e.datetime IS NOT NULL
),
counts AS (
  SELECT department, job, quarter, count(DISTINCT id) AS hires
  FROM matches GROUP BY department, job, quarter
)
SELECT department, job,
       max(CASE WHEN quarter = 1 THEN hires END) AS Q1,
       max(CASE WHEN quarter = 2 THEN hires END) AS Q2,
       max(CASE WHEN quarter = 3 THEN hires END) AS Q3,
       max(CASE WHEN quarter = 4 THEN hires END) AS Q4
FROM counts
GROUP BY department, job
ORDER BY department, job
