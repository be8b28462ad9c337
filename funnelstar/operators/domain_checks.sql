-- Domain rule violations of the operational tables (DuckDB).
SELECT DISTINCT * FROM (
  SELECT 'app_leads' AS table_name, id AS row_id, 'stage' AS rule FROM app_leads
    WHERE stage IS NULL OR stage NOT IN ('new','consult','quote','won','lost')
  UNION ALL SELECT 'app_leads', id, 'name_required' FROM app_leads WHERE customerName IS NULL
  UNION ALL SELECT 'app_leads', id, 'name_length' FROM app_leads WHERE length(customerName) > 160
  UNION ALL SELECT 'app_leads', id, 'rep_fk' FROM app_leads WHERE rep_id IS NULL OR rep_id NOT IN (SELECT id FROM reps WHERE id IS NOT NULL)
  UNION ALL SELECT 'app_leads', id, 'source_fk' FROM app_leads
    WHERE leadSource_id IS NULL OR leadSource_id NOT IN (SELECT id FROM lead_sources WHERE id IS NOT NULL)
  UNION ALL SELECT 'reps', id, 'showroom' FROM reps WHERE showroom IS NULL OR showroom NOT IN ('austin','la','dallas','online')
  UNION ALL SELECT 'reps', id, 'name_length' FROM reps WHERE length(name) > 120
  UNION ALL SELECT 'reps', id, 'email_unique' FROM reps
    WHERE email IN (SELECT email FROM reps WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL SELECT 'lead_sources', id, 'channel' FROM lead_sources
    WHERE channel IS NULL OR channel NOT IN ('web','referral','showroom','event','ad','partner')
  UNION ALL SELECT 'lead_sources', id, 'name_unique' FROM lead_sources
    WHERE name IN (SELECT name FROM lead_sources WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)
  UNION ALL SELECT 'quotes', id, 'status' FROM quotes WHERE status IS NULL OR status NOT IN ('draft','sent','accepted','rejected')
  UNION ALL SELECT 'quotes', id, 'lead_fk' FROM quotes WHERE lead_id IS NULL OR lead_id NOT IN (SELECT id FROM app_leads WHERE id IS NOT NULL)
)
