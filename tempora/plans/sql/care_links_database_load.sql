-- care_links_database_load
WITH fitting AS (
  SELECT DISTINCT * FROM care_links
  WHERE doctor_uin IS NOT NULL AND patient_uin IS NOT NULL AND (name IS NULL OR length(name) <= 10)
), day AS (
  SELECT DISTINCT CAST(updated_at AS DATE) AS load_day, doctor_uin, patient_uin FROM fitting
), held AS (
  SELECT d.*, f.name FROM day d JOIN fitting f USING (doctor_uin, patient_uin)
  WHERE CAST(f.updated_at AS DATE) <= d.load_day
  QUALIFY row_number() OVER (PARTITION BY d.load_day, doctor_uin, patient_uin ORDER BY f.seq DESC) = 1
), steps AS (
  SELECT *, lag(name) OVER w AS old_name, row_number() OVER w AS step
  FROM held WINDOW w AS (PARTITION BY doctor_uin, patient_uin ORDER BY load_day)
)
SELECT load_day, doctor_uin, patient_uin, CASE step WHEN 1 THEN 'insert' ELSE 'update' END AS action, old_name, name AS new_name
FROM steps WHERE step = 1 OR name IS DISTINCT FROM old_name
