-- The winning copy of each ride, with its station ids as they were delivered.
SELECT * EXCLUDE (copy_rank) FROM ranked_copies WHERE copy_rank = 1
