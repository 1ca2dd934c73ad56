"""Popularity and genre models on the feature store, with MLlib."""
