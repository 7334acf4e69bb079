"""Operations of a training-data pipeline over document tables: quality,
language and toxicity scores, deduplication, decontamination, tokenization,
language-model scores and exact nearest neighbours."""
