-- Each commit once, with its time as a plain UTC timestamp.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at)
FROM consumer_commits
