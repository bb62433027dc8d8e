SELECT ${run_day} - 1
