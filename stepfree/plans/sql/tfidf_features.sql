SELECT id, term, weight FROM training_weights
