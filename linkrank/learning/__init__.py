"""Models trained on the link graph: spam scores, provisional ranks, suggestions, embeddings."""
