"""Machine learning jobs: match probabilities, field weights and admission probabilities."""
