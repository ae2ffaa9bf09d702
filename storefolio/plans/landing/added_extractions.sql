-- Outcome, store and number of findings of each waiting document.
-- uses: waiting_texts, text_findings
SELECT file_id, relative_path, form AS doc_type, failed, store_number, count(finding_index) AS finding_count
FROM waiting_texts LEFT JOIN text_findings USING (relative_path, form)
GROUP BY ALL
