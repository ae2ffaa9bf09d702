-- The label and type of each staged text that names one.
-- uses: text_lines
SELECT relative_path, classify_label, doc_type
FROM text_lines JOIN (VALUES
    (1, 'inspection', 'Inspection Report', 'INSPECTION'),
    (2, 'work order', 'Maintenance Work Order', 'MAINTENANCE'),
    (3, 'incident', 'Incident Report', 'INCIDENT'),
    (4, 'planogram', 'Planogram Audit', 'PLANOGRAM')
) AS terms(precedence, term, classify_label, doc_type) ON contains(folded, term)
QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY line_number, precedence) = 1
