-- The five newest classification runs.
SELECT run_id, scheduled_time, state, error_code, error_message
FROM task_history
WHERE task_name = 'TASK_CLASSIFY_DOCS'
ORDER BY scheduled_time DESC, run_id DESC
LIMIT 5
