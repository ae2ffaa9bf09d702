-- The four overview requests, with one row per group and measure.
-- uses: inspection_findings, maintenance_orders, incident_reports, planogram_findings
SELECT request_number, dimension_1, dimension_2, unnest(map_keys(measures)) AS measure_name,
    unnest(map_values(measures)) AS measure_value
FROM (
    SELECT 1, inspection_type, severity, MAP {'finding_count': count(*), 'inspection_count': count(DISTINCT file_id)}
    FROM inspection_findings GROUP BY ALL
    UNION ALL
    SELECT 2, category, priority, MAP {'order_count': count(*), 'open_order_count': count(*) FILTER (status = 'OPEN')}
    FROM maintenance_orders GROUP BY ALL
    UNION ALL
    SELECT 3, store_number, incident_type, MAP {'incident_count': count(*)}
    FROM incident_reports WHERE severity = 'HIGH' GROUP BY ALL
    UNION ALL
    SELECT 4, department, planogram_id,
        MAP {'finding_count': count(*), 'non_compliant_count': count(*) FILTER (compliance_status = 'NON-COMPLIANT')}
    FROM planogram_findings GROUP BY ALL
) AS answers(request_number, dimension_1, dimension_2, measures)
