SELECT * EXCLUDE (copy_rank) FROM ranked_copies WHERE copy_rank = 1
