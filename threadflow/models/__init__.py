"""Machine learning models for topics, sentiment, word similarity and hot post prediction."""
