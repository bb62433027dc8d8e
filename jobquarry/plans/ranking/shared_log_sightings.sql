-- The log after all writers, whose statement provides the table shared_log.
SELECT * FROM shared_log
