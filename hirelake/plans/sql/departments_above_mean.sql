-- Report 2: departments whose all-time hire rows exceed the mean
-- per-department row count of the baseline year (parameter :baseline_year).
WITH history AS (
  SELECT department_id,
         count(1) AS hires_count,
         count_if(datetime >= make_timestamp(:baseline_year, 1, 1, 0, 0, 0, 'UTC')
                  AND datetime < make_timestamp(:baseline_year + 1, 1, 1, 0, 0, 0, 'UTC')) AS base_count
  FROM IDENTIFIER(:hired_employees)
  WHERE department_id IS NOT NULL
  GROUP BY department_id
)
SELECT h.department_id AS id, d.department, h.hires_count
FROM history h
JOIN IDENTIFIER(:departments) d ON h.department_id = d.id
WHERE h.hires_count > (SELECT avg(base_count) FROM history WHERE base_count > 0)
ORDER BY h.hires_count DESC, id, department
