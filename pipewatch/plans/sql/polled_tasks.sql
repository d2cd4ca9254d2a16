-- The listed tasks of the run that each poll names.
SELECT * FROM ${listed_tasks} SEMI JOIN ${first_listed_run} USING (poll_id, run_id)
