-- Bill rows whose flags contradict their amounts.
SELECT src_file, src_row, student_id, bill_name, problems FROM (
  SELECT *, list_filter([
      CASE WHEN paid_flag IS NULL AND unpaid_flag IS NULL THEN 'flag missing' END,
      CASE WHEN paid_flag IS NOT NULL AND unpaid_flag IS NOT NULL THEN 'both flags' END,
      CASE WHEN paid_flag = 'Lunas' AND outstanding > 0 THEN 'settled with balance' END,
      CASE WHEN unpaid_flag = 'Belum' AND outstanding = 0 THEN 'unpaid without balance' END,
      CASE WHEN total IS NOT NULL AND paid IS NOT NULL AND outstanding IS NOT NULL
           AND paid + outstanding <> total THEN 'amounts disagree' END],
    lambda x: x IS NOT NULL) AS problems
  FROM bills)
WHERE len(problems) > 0
