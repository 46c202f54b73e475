"""Text classifiers for language, quality and toxicity."""
