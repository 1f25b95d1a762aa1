SELECT term, occurrences, row_count, idf FROM vocabulary
