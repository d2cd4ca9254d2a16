SELECT poll.*
FROM ${first_listed_run} poll
ANTI JOIN task_payloads answer
       ON answer.poll_id = poll.poll_id AND answer.run_id = poll.run_id
      AND answer.fetched_at BETWEEN poll.fetched_at AND poll.fetched_at + INTERVAL 5 MINUTE
