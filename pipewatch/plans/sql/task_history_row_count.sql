SELECT count(*) AS row_count FROM ${task_history_load}
