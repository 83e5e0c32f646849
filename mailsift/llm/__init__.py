"""Training-data preparation for language models: tokenising, filtering,
near-duplicate joins, vector search, packing and chat formatting, each as a
Spark job over whole tables."""
