"""Jobs that read sources and write tables: landing, silver, gold, features, models."""
