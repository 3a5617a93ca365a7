-- Normalized bills computed in plain SQL (DuckDB dialect) from bill_export.
SELECT *,
  CASE WHEN month(bill_date) >= 7
    THEN CAST(year(bill_date) AS VARCHAR) || '-' || CAST(year(bill_date) + 1 AS VARCHAR)
    ELSE CAST(year(bill_date) - 1 AS VARCHAR) || '-' || CAST(year(bill_date) AS VARCHAR) END AS academic_year
FROM (
SELECT
  src_file, src_row, student_id, student_name, bill_name,
  COALESCE(
    CASE WHEN regexp_matches(bd, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
      THEN try_strptime(bd, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_matches(bd, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
      THEN try_strptime(bd, '%d-%m-%Y')::DATE END,
    CASE WHEN regexp_matches(bd, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN try_strptime(bd, '%d/%m/%Y')::DATE END) AS bill_date,
  COALESCE(
    CASE WHEN regexp_matches(dd, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
      THEN try_strptime(dd, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_matches(dd, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
      THEN try_strptime(dd, '%d-%m-%Y')::DATE END,
    CASE WHEN regexp_matches(dd, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN try_strptime(dd, '%d/%m/%Y')::DATE END) AS due_date,
  try_strptime(NULLIF(regexp_extract(payment_raw, '([0-9]{2}-[0-9]{2}-[0-9]{4})', 1), ''),
               '%d-%m-%Y')::DATE AS payment_date,
  TRY_CAST(replace(total_raw, ',', '') AS DECIMAL(18,2)) AS total,
  TRY_CAST(replace(paid_raw, ',', '') AS DECIMAL(18,2)) AS paid,
  TRY_CAST(replace(outstanding_raw, ',', '') AS DECIMAL(18,2)) AS outstanding,
  paid_flag, unpaid_flag,
  CASE regexp_extract(bill_name,
         '(JANUARI|FEBRUARI|MARET|APRIL|MEI|JUNI|JULI|AGUSTUS|SEPTEMBER|OKTOBER|NOVEMBER|DESEMBER)', 1)
    WHEN 'JULI' THEN '01' WHEN 'AGUSTUS' THEN '02' WHEN 'SEPTEMBER' THEN '03'
    WHEN 'OKTOBER' THEN '04' WHEN 'NOVEMBER' THEN '05' WHEN 'DESEMBER' THEN '06'
    WHEN 'JANUARI' THEN '07' WHEN 'FEBRUARI' THEN '08' WHEN 'MARET' THEN '09'
    WHEN 'APRIL' THEN '10' WHEN 'MEI' THEN '11' WHEN 'JUNI' THEN '12' END AS month_order,
  CASE kw WHEN 'BIAYA PANGKAL' THEN '01' WHEN 'SPP' THEN '02'
    WHEN 'BIAYA KEGIATAN SATU TAHUN' THEN '03' WHEN 'JEMPUTAN' THEN '04' WHEN 'INFAQ' THEN '05'
    WHEN 'TUNGGAKAN ALUMNI' THEN '06' WHEN 'PEMBELIAN MINIMART' THEN '07'
    WHEN 'BIAYA PENDIDIKAN' THEN '08' END AS category_code,
  CASE WHEN kw IN ('BIAYA PANGKAL', 'SPP', 'BIAYA KEGIATAN SATU TAHUN', 'JEMPUTAN', 'INFAQ',
                   'TUNGGAKAN ALUMNI', 'PEMBELIAN MINIMART', 'BIAYA PENDIDIKAN') THEN kw END AS category,
  upper(NULLIF(regexp_extract(tags, '(?i)(SDIT|TKAE|TKAS|PKBM)', 1), '')) AS unit,
  upper(NULLIF(regexp_extract(tags, '([0-9][a-zA-Z])', 1), '')) AS class_name
FROM (
  SELECT *,
    regexp_extract(bill_date_raw, '^([^ T]*)', 1) AS bd,
    regexp_extract(due_date_raw, '^([^ T]*)', 1) AS dd,
    regexp_extract(bill_name,
      '(BIAYA PANGKAL|SPP|BIAYA KEGIATAN SATU TAHUN|JEMPUTAN|INFAQ|TUNGGAKAN ALUMNI |PEMBELIAN MINIMART|BIAYA PENDIDIKAN)',
      1) AS kw
  FROM bill_export)
)
