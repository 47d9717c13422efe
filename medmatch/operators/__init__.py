"""DataFrame-to-DataFrame operators: records, ids, text, TF-IDF, similarity,
collaborative filtering, evaluation and word vectors."""
