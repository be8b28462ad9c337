-- Every export row typed, parsed and conformed, keeping the raw id (DuckDB).
WITH rules AS (SELECT DISTINCT rule_set, priority, match_kind, pattern, canonical FROM conform_rules),
b AS (
  SELECT *,
    trim(created) AS t_created, trim(consult_date) AS t_consult, trim(won_date) AS t_won, trim(last_updated) AS t_last
  FROM lead_export
),
typed AS (
  SELECT
    lead_id_legacy,
    trim(lead_id_legacy) AS LeadId,
    trim(Customer_Name) AS CustomerName,
    trim(regexp_replace(lower(
      CASE WHEN instr(Customer_Name, ',') > 0
           THEN trim(substr(Customer_Name, instr(Customer_Name, ',') + 1)) || ' ' || trim(substr(Customer_Name, 1, instr(Customer_Name, ',') - 1))
           ELSE Customer_Name END), ' +', ' ', 'g')) AS NormName,
    CASE WHEN trim(lower(customer_email)) IN ('', 'n/a', '-') THEN NULL ELSE trim(lower(customer_email)) END AS Email,
    CASE WHEN TRY_CAST(regexp_replace(Estimated_Value, '[$, ]', '', 'g') AS DECIMAL(12,2)) >= 0
         THEN TRY_CAST(regexp_replace(Estimated_Value, '[$, ]', '', 'g') AS DECIMAL(12,2)) END AS EstimatedValue,
    COALESCE((SELECT r.canonical FROM rules r WHERE r.rule_set = 'stage' AND (
        (r.match_kind = 'exact' AND r.pattern = trim(lower(b.Stage))) OR (r.match_kind = 'contains' AND contains(lower(b.Stage), r.pattern)))
      ORDER BY r.priority LIMIT 1), 'unknown') AS Stage,
    COALESCE((SELECT r.canonical FROM rules r WHERE r.rule_set = 'source' AND (
        (r.match_kind = 'exact' AND r.pattern = trim(lower(b.Source))) OR (r.match_kind = 'contains' AND contains(lower(b.Source), r.pattern)))
      ORDER BY r.priority LIMIT 1), 'Unknown') AS LeadSourceName,
    COALESCE((SELECT r.canonical FROM rules r WHERE r.rule_set = 'rep' AND (
        (r.match_kind = 'exact' AND r.pattern = trim(lower(b.Rep))) OR (r.match_kind = 'contains' AND contains(lower(b.Rep), r.pattern)))
      ORDER BY r.priority LIMIT 1), 'Unknown') AS RepName,
    COALESCE((SELECT r.canonical FROM rules r WHERE r.rule_set = 'project' AND (
        (r.match_kind = 'exact' AND r.pattern = trim(lower(b.project_type))) OR (r.match_kind = 'contains' AND contains(lower(b.project_type), r.pattern)))
      ORDER BY r.priority LIMIT 1), 'Other') AS ProjectType,
    t_created, t_consult, t_won, t_last,
    CASE WHEN trim(quote_amount) <> '' AND lower(trim(quote_amount)) NOT IN ('n/a', '-', 'tbd') THEN 1 ELSE 0 END AS HasQuote
  FROM b
),
parsed AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(t_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(t_created, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(t_created, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(t_created, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_created, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') THEN TRY_CAST(try_strptime(t_created, '%b %d %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_created, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_created, '%b %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_created, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_created, '%B %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_created, '[0-9]{5}') AND CAST(t_created AS INTEGER) BETWEEN 40000 AND 50000
           THEN CAST(DATE '1899-12-30' + CAST(t_created AS INTEGER) AS DATE) END) AS CreatedDate,
    COALESCE(
      CASE WHEN regexp_full_match(t_consult, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(t_consult, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(t_consult, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(t_consult, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_consult, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') THEN TRY_CAST(try_strptime(t_consult, '%b %d %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_consult, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_consult, '%b %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_consult, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_consult, '%B %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_consult, '[0-9]{5}') AND CAST(t_consult AS INTEGER) BETWEEN 40000 AND 50000
           THEN CAST(DATE '1899-12-30' + CAST(t_consult AS INTEGER) AS DATE) END) AS ConsultDate,
    COALESCE(
      CASE WHEN regexp_full_match(t_won, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(t_won, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(t_won, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(t_won, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_won, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') THEN TRY_CAST(try_strptime(t_won, '%b %d %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_won, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_won, '%b %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_won, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_won, '%B %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_won, '[0-9]{5}') AND CAST(t_won AS INTEGER) BETWEEN 40000 AND 50000
           THEN CAST(DATE '1899-12-30' + CAST(t_won AS INTEGER) AS DATE) END) AS WonDate,
    COALESCE(
      CASE WHEN regexp_full_match(t_last, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(t_last, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(t_last, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(t_last, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_last, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') THEN TRY_CAST(try_strptime(t_last, '%b %d %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_last, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_last, '%b %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_last, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN TRY_CAST(try_strptime(t_last, '%B %d, %Y') AS DATE) END,
      CASE WHEN regexp_full_match(t_last, '[0-9]{5}') AND CAST(t_last AS INTEGER) BETWEEN 40000 AND 50000
           THEN CAST(DATE '1899-12-30' + CAST(t_last AS INTEGER) AS DATE) END) AS LastUpdated
  FROM typed
)
SELECT lead_id_legacy, LeadId, CustomerName, NormName, Email, EstimatedValue, Stage, LeadSourceName, RepName,
       ProjectType, CreatedDate, ConsultDate, WonDate, LastUpdated, HasQuote
FROM parsed
